"""Rows of one key are reduced where they lie, before they meet another table."""

import random
from datetime import datetime, timedelta

import pytest

from shopcast.operators import features, inventory, prepare


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_orders_are_summed_before_the_catalog_join(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        products = spark.sql("SELECT CAST(id AS STRING) id, 5.00BD stock, 1.00BD min_stock FROM range(3)")
        orders = spark.sql("SELECT CAST(id % 3 AS STRING) product_id, 2.00BD quantity FROM range(9)")
        plan = _plan(inventory.stock_after_orders(products, orders))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    below = plan[plan.index("SortMergeJoin"):]
    assert "HashAggregate" in below


def test_seeded_sample_limits_seeded_splits_only(spark):
    day = datetime(2025, 1, 1)
    rows = [(s, f"p{i}", (day + timedelta(i)).date()) for i in range(40) for s in ("train", "val", "test")]
    samples = spark.createDataFrame(rows, "split string, stock_code string, day date")
    got = prepare.seeded_sample(samples, 10, {"train": 1, "val": 2})
    counts = {r["split"]: r["count"] for r in got.groupBy("split").count().collect()}
    assert counts == {"train": 10, "val": 10, "test": 40}


def test_mean_price_is_the_same_under_any_partitioning(spark):
    rng = random.Random(8)
    rows = [(str(i), f"p{i % 3}", "d", 1, datetime(2025, 1, 1 + i % 2), round(rng.uniform(0.01, 99), 2), 1, "Spain")
            for i in range(4000)]
    lines = spark.createDataFrame(rows, "InvoiceNo string, StockCode string, Description string, Quantity long, "
                                        "InvoiceDate timestamp, UnitPrice double, CustomerID long, Country string")
    few, many = [sorted(map(tuple, features.product_day_demand(lines.repartition(n)).collect())) for n in (3, 17)]
    assert few == many


def _training_rows(spark, **changed):
    cells = {c: f"CAST(id AS DOUBLE) AS {c}" for c in prepare.FEATURE_ORDER} | changed
    return spark.range(5).selectExpr(*cells.values())


@pytest.mark.parametrize("changed, failed", [
    ({}, []),
    ({"month": "CAST(NULL AS DOUBLE) AS month"}, ["finite values"]),
    ({"month": "IF(id = 1, DOUBLE('NaN'), id) AS month"}, ["finite values"]),
    ({"month": "1.0D AS month"}, ["no constant feature"]),
    ({"month": "'may' AS month"}, ["numeric features"]),
])
def test_quality_gate_names_what_fails(spark, changed, failed):
    checks = prepare.quality_gate(_training_rows(spark, **changed))
    assert set(failed) <= {name for name, ok in checks if not ok}
    assert bool(failed) != all(ok for _, ok in checks)


def test_quality_gate_wants_the_fixed_order(spark):
    rows = _training_rows(spark)
    with pytest.raises(ValueError, match="feature order"):
        prepare.require(prepare.quality_gate(rows.select(*reversed(rows.columns))))


def test_sequence_gate(spark):
    kind = "inputs array<array<double>>, label double"
    good, bad = ([[1.0, 2.0]], 3.0), ([[1.0, float("nan")]], 3.0)
    assert all(ok for _, ok in prepare.sequence_gate(spark.createDataFrame([good], kind)))
    assert dict(prepare.sequence_gate(spark.createDataFrame([good, bad], kind)))["finite sequences"] is False
    assert dict(prepare.sequence_gate(spark.createDataFrame([], kind)))["sequences present"] is False
