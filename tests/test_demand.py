import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopcast.operators.cleaning import clean_lines, quarantine_lines
from shopcast.operators.features import demand_features
from shopcast.plans import demand
from shopcast.sources.tables import SCHEMAS, read_invoice_lines
from tests.frames import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_demand_feature_build_matches_sql(spark, data_root, folder, scratch):
    path = f"{data_root}/{folder}"
    got = demand.demand_feature_build(spark, path, out=scratch)
    assert_same(got, duck(path), demand.DEMAND_FEATURES_SQL, key=["stock_code", "day"])


def test_invoice_line_quarantine_matches_sql(spark, odd_dir, scratch):
    got = demand.invoice_line_quarantine(spark, odd_dir, out=scratch)
    # Equal rows are interchangeable, so compare the multiset of whole rows.
    assert_same(got, duck(odd_dir), demand.INVOICE_LINE_QUARANTINE_SQL)


def test_cleaning_audit_matches_sql(spark, odd_dir):
    got = demand.cleaning_audit(spark, odd_dir)
    assert_same(got, duck(odd_dir), demand.CLEANING_AUDIT_SQL, key=["step_order"])


def _line(inv, code, qty, day, price=1.0, country="X", desc="d", cust=1, loaded=None):
    ts = dt.datetime(2025, 1, 1, 10) + dt.timedelta(days=day)
    return (inv, code, desc, qty, ts, price, cust, country, loaded or ts)


def test_series_lengths_give_expected_feature_rows(spark):
    # Series of 30, 31 and 41 days give 0, 1 and 11 feature rows; a gap inside a
    # series does not create rows, lags count rows.
    rows = []
    for code, n in [("A", 30), ("B", 31), ("C", 41)]:
        for d in range(n):
            rows.append(_line(str(d), code, d + 1, d * (2 if code == "C" else 1)))
    df = spark.createDataFrame(rows, SCHEMAS["invoice_lines"])
    feats = demand_features(clean_lines(df))
    counts = {r["stock_code"]: r["count"] for r in feats.groupBy("stock_code").count().collect()}
    assert counts == {"B": 1, "C": 11}
    first_c = feats.filter("stock_code = 'C'").orderBy("day").first()
    assert first_c["quantity"] == 31 and first_c["lag_1"] == 30 and first_c["lag_30"] == 1
    assert first_c["rolling_mean_7"] == pytest.approx(sum(range(24, 31)) / 7)


def test_tied_country_mode_is_smallest(spark):
    rows = [_line("1", "A", 1, 0, country="Spain"), _line("2", "A", 1, 0, country="France")]
    rows += [_line(str(10 + d), "A", 1, d) for d in range(1, 31)]
    df = spark.createDataFrame(rows, SCHEMAS["invoice_lines"])
    from shopcast.operators.features import product_day_demand
    day0 = product_day_demand(clean_lines(df)).filter(F.col("day") == dt.date(2025, 1, 1)).first()
    assert day0["country"] == "France" and day0["n_lines"] == 2


def test_quarantine_flags_exactly_one_original_per_copy_group(spark, scratch):
    ts = dt.datetime(2025, 3, 1, 12)
    base = ("1", "A", "d", 2, ts, 1.0, 7, "X")
    rows = [base + (ts,), base + (ts,), base + (ts + dt.timedelta(days=1),),
            ("C2", "A", None, -1, ts, 0.0, None, "X", ts)]
    path = f"{scratch}/lines"
    spark.createDataFrame(rows, SCHEMAS["invoice_lines"]).coalesce(1).write.parquet(path)
    from shopcast.sources.tables import ROW_ID
    got = quarantine_lines(read_invoice_lines(spark, path, with_row_id=True), ROW_ID).collect()
    reasons = sorted(tuple(r["reasons"]) for r in got)
    assert reasons == sorted([(), ("repeat",), ("repeat",),
                              ("missing_description", "missing_customer",
                               "non_positive_quantity", "non_positive_price", "cancelled")])


def test_missing_column_is_named(spark, scratch):
    path = f"{scratch}/bad"
    spark.createDataFrame([("1", "A")], "InvoiceNo string, StockCode string").write.parquet(path)
    with pytest.raises(ValueError, match="Description.*Quantity"):
        read_invoice_lines(spark, path)


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_ingest_reads_csv_and_json_folders_exactly(spark, sf001, scratch, fmt):
    lines = read_invoice_lines(spark, f"{sf001}/invoice_lines.parquet")
    path = f"{scratch}/lines_{fmt}"
    if fmt == "csv":
        from shopcast.sources.sinks import write_csv
        write_csv(lines, path)
    else:
        lines.write.json(path)
    back = read_invoice_lines(spark, path, fmt=fmt)
    assert back.schema == lines.schema
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0


def test_csv_columns_are_read_by_name(spark, sf001, scratch):
    lines = read_invoice_lines(spark, f"{sf001}/invoice_lines.parquet").limit(500).cache()
    from shopcast.sources.sinks import write_csv
    shuffled = lines.select(*reversed(lines.columns)).selectExpr("'x' AS note", "*")
    back = read_invoice_lines(spark, write_csv(shuffled, f"{scratch}/shuffled"), fmt="csv")
    assert back.columns == lines.columns
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0
