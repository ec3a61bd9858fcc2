from shopcast.operators.features import demand_features
from shopcast.plans import store
from shopcast.plans.demand import load_clean_lines


def _explained(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_feature_build_prunes_columns_and_pushes_filters(spark, sf001, capsys):
    plan = _explained(demand_features(load_clean_lines(spark, sf001)), capsys)
    blocks = [block.strip() for block in plan.split("\n\n")]
    details = [b for b in blocks if b.startswith("(") and "Scan parquet" in b.split("\n")[0]]
    assert len(details) == 1
    scan = details[0]
    read_schema = [line for line in scan.splitlines() if line.startswith("ReadSchema")][0]
    pushed = [line for line in scan.splitlines() if line.startswith("PushedFilters")][0]
    assert "loaded_at" not in read_schema
    for f in ["IsNotNull(Description)", "IsNotNull(CustomerID)", "IsNotNull(UnitPrice)",
              "IsNotNull(InvoiceDate)", "GreaterThan(Quantity,0)", "GreaterThan(UnitPrice,0.0)"]:
        assert f in pushed, f


def test_feature_build_shuffles_three_times(spark, sf001, capsys):
    # Dedup of lines, product-day totals, and the per-product window; the lags,
    # rolling frames and warm-up cut share one sort.
    plan = _explained(demand_features(load_clean_lines(spark, sf001)), capsys)
    plan = plan.split("\n\n")[0]
    assert plan.count("Exchange (") == 3
    assert plan.count("Sort (") == 1


def test_order_items_are_parsed_once_per_row(spark, sf001):
    for job in [store.order_line_totals, store.lenient_cast, store.order_items_json,
                store.top_items_completed]:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("from_json") == 1, job.__name__
