import re

import pytest

from shopcast.operators import baskets
from shopcast.operators.baskets import bought_together
from shopcast.plans import demand
from tests.frames import assert_same, duck


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_bought_together_matches_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_same(demand.bought_together(spark, folder), duck(folder), demand.BOUGHT_TOGETHER_SQL,
                key=["stock_code", "rank"])


def test_repeated_lines_count_once_and_lone_products_have_no_row(spark):
    lines = spark.createDataFrame(
        [("1", "a"), ("1", "a"), ("1", "b"), ("2", "a"), ("2", "b"), ("2", "c"), ("3", "d")],
        "InvoiceNo string, StockCode string")
    rows = {(r["stock_code"], r["rank"]): r for r in bought_together(lines).collect()}
    assert {key: r["companion"] for key, r in rows.items()} == {
        ("a", 1): "b", ("a", 2): "c", ("b", 1): "a", ("b", 2): "c", ("c", 1): "a", ("c", 2): "b"}
    assert (rows["a", 1]["n_together"], rows["a", 1]["share"], rows["a", 1]["lift"]) == (2, 1.0, 1.5)


def test_more_pairs_are_dealt_into_more_parts(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PAIRS_PER_TASK", 10, raising=False)
    # 20 invoices with 3 pairs each.
    lines = spark.createDataFrame([(str(i), c) for i in range(20) for c in "abc"], "InvoiceNo string, StockCode string")
    got = bought_together(lines)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"hashpartitioning\(InvoiceNo#\d+, (\d+)\), REPARTITION_BY_NUM", plan)) == {"7"}
    assert {(r["stock_code"], r["companion"], r["n_together"]) for r in got.collect()} == {
        (a, b, 20) for a in "abc" for b in "abc" if a != b}
