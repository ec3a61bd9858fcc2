import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopcast.functions.text import ITEMS_TYPE
from shopcast.operators import sales
from shopcast.plans import store
from shopcast.sources.tables import SCHEMAS
from tests.frames import assert_same, duck

CASES = [
    (store.lenient_cast, store.LENIENT_CAST_SQL, ["order_id"]),
    (store.completed_sales_daily, store.COMPLETED_SALES_DAILY_SQL, ["date"]),
    (store.completed_sales_monthly, store.COMPLETED_SALES_MONTHLY_SQL, ["year_month"]),
    (store.status_distribution, store.STATUS_DISTRIBUTION_SQL, ["source", "status"]),
    (store.status_trend, store.STATUS_TREND_SQL, ["date", "status"]),
    (store.executive_summary, store.EXECUTIVE_SUMMARY_SQL, None),
    (store.store_kpis, store.STORE_KPIS_SQL, None),
    (store.top_items_completed, store.TOP_ITEMS_COMPLETED_SQL, ["rank"]),
    (store.recent_orders, store.RECENT_ORDERS_SQL, ["rank"]),
    (store.table_listing, store.TABLE_LISTING_SQL, ["position"]),
    (store.checkout_validation, store.CHECKOUT_VALIDATION_SQL, ["order_id"]),
    (store.order_lookup, store.ORDER_LOOKUP_SQL, ["order_id"]),
    (store.order_line_totals, store.ORDER_LINE_TOTALS_SQL, ["order_id"]),
    (store.order_items_json, store.ORDER_ITEMS_JSON_SQL, ["order_id"]),
    (store.catalog_labels, store.CATALOG_LABELS_SQL, ["product_id"]),
    (store.order_admission, store.ORDER_ADMISSION_SQL, ["order_id"]),
    (store.pending_order_allocation, store.PENDING_ORDER_ALLOCATION_SQL, ["order_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_store_job_matches_sql(spark, data_root, folder, job, sql, key):
    path = f"{data_root}/{folder}"
    assert_same(job(spark, path), duck(path), sql, key=key)


def _order(oid, items, status="Pendiente", created="2025-01-01T10:00:00.000000+00:00"):
    return (oid, "Ana", "a@b.co", "600000000", "Calle Mayor 1", 0.0, status, items, created)


def test_older_orders_are_served_first(spark):
    products = spark.createDataFrame([("p1", None, "Taza", "", 2.0, 5, None, "2025-01-02"),
                                      ("p2", None, "Vela", "", 1.0, -3, None, "2025-01-01")], SCHEMAS["store_products"])

    def items(*pairs):
        return "[" + ", ".join(f'{{"name": "{n}", "quantity": {q}, "price": 1.0}}' for n, q in pairs) + "]"

    orders = [_order("b", items(("Taza", 1), ("Taza", 2)), created="2025-01-01T10:00:00.000000+00:00"),
              _order("a", items(("Taza", 4)), created="2025-01-02T10:00:00.000000+00:00"),
              _order("late", items(("Taza", 1)), created="some day"),
              _order("none", items(("Vela", 1), ("Nada", 2), ("Taza", 0)), created="2024-01-01T10:00:00.000000+00:00"),
              _order("empty", "[]"), _order("done", items(("Taza", 5)), "Completado", "2020-01-01T10:00:00.000000+00:00")]
    found = sales.allocate_stock(spark.createDataFrame(orders, SCHEMAS["store_orders"]), products).collect()
    assert {tuple(r) for r in found} == {("b", 3, 3, 0, True), ("a", 4, 2, 2, False), ("late", 1, 0, 1, False),
                                         ("none", 3, 0, 3, False), ("empty", 0, 0, 0, False)}


def test_admission_edge_cases(spark):
    products = spark.createDataFrame(
        [("p1", None, "Taza", "", 2.0, 5, None, "2025-01-02"),
         ("p0", None, "Taza", "", 2.0, 1, None, "2025-01-01"),  # older duplicate name wins
         ("p2", None, "Vela", "", 1.0, 9, None, "2025-01-01")], SCHEMAS["store_products"])
    orders = spark.createDataFrame([
        _order("empty", "[]"),
        _order("broken", '[{"name": "Taza", "quan'),
        _order("short", '[{"name": "Vela", "quantity": 2, "price": 1.005}, '
                        '{"name": "Taza", "quantity": 2, "price": 2.0}]'),
        _order("unknown_then_invalid", '[{"name": "Nada", "quantity": 1, "price": 1.0}, '
                                       '{"name": "Vela", "quantity": 0, "price": 1.0}]'),
        _order("ok", '[{"name": "Vela", "quantity": 3, "price": 1.005}]'),
    ], SCHEMAS["store_orders"])
    got = {r["order_id"]: r for r in sales.order_admission(orders, products).collect()}
    assert got["empty"]["accepted"] and got["empty"]["total"] == 0.0
    assert got["broken"]["accepted"]
    assert (got["short"]["reason"], got["short"]["failed_item"]) == ("insufficient_stock", 1)
    bad = got["unknown_then_invalid"]
    assert (bad["reason"], bad["failed_item"], bad["total"]) == ("invalid_item", 1, None)
    assert got["ok"]["total"] == 3.02


def test_lenient_dates_and_offsets(spark):
    orders = spark.createDataFrame([
        _order("a", None, created=" 2025-03-01 23:30:00 "),
        _order("b", None, created="2025-03-01T23:30:00-01:00"),
        _order("c", None, created="2025-02-29T10:00:00"),
        _order("d", None, created="31/02/2026 10:00"),
    ], SCHEMAS["store_orders"])
    got = {r["order_id"]: r for r in sales.lenient_orders(orders).collect()}
    assert got["a"]["created_ts"] == dt.datetime(2025, 3, 1, 23, 30)
    assert got["b"]["created_ts"] == dt.datetime(2025, 3, 2, 0, 30)
    assert got["c"]["created_ts"] is None and got["d"]["created_ts"] is None
    assert got["a"]["n_items"] == 0 and got["a"]["total"] == 0.0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_items_survive_a_json_round_trip(spark, data_root, folder):
    items = store.order_items_json(spark, f"{data_root}/{folder}")
    back = items.withColumn("again", F.from_json(F.to_json("items"), ITEMS_TYPE))
    assert back.filter(~F.col("again").eqNullSafe(F.col("items"))).count() == 0
    assert back.filter(F.size("items") > 0).count() > 0
