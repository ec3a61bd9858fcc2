import pytest

from shopcast.operators import cleaning
from shopcast.plans import stages
from shopcast.sources.tables import read_table, seed_catalog
from tests.frames import assert_same, duck

KEYED = [
    (stages.dedup_lines, stages.DEDUP_LINES_SQL, None),
    (stages.drop_incomplete, stages.DROP_INCOMPLETE_SQL, None),
    (stages.valid_sales, stages.VALID_SALES_SQL, None),
    (stages.product_day_demand, stages.PRODUCT_DAY_DEMAND_SQL, ["stock_code", "day"]),
    (stages.demand_lags, stages.DEMAND_LAGS_SQL, ["stock_code", "day"]),
    (stages.demand_rolling, stages.DEMAND_ROLLING_SQL, ["stock_code", "day"]),
    (stages.calendar_features, stages.CALENDAR_FEATURES_SQL, ["stock_code", "day"]),
]
WITH_OUT = [
    (stages.strict_cast, stages.STRICT_CAST_SQL, None),
    (stages.label_encode, stages.LABEL_ENCODE_SQL, ["column", "value"]),
    (stages.standard_scale, stages.STANDARD_SCALE_SQL, ["column"]),
    (stages.chronological_split, stages.CHRONOLOGICAL_SPLIT_SQL, ["stock_code", "day"]),
    (stages.feature_label_projection, stages.FEATURE_LABEL_PROJECTION_SQL, ["stock_code", "day"]),
    (stages.split_roundtrip, stages.SPLIT_ROUNDTRIP_SQL, ["stock_code", "day"]),
    (stages.union_splits, stages.UNION_SPLITS_SQL, ["stock_code", "day"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", KEYED, ids=[c[0].__name__ for c in KEYED])
def test_stage_matches_sql(spark, data_root, folder, job, sql, key):
    path = f"{data_root}/{folder}"
    assert_same(job(spark, path), duck(path), sql, key=key, rel=1e-7, abs_=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", WITH_OUT, ids=[c[0].__name__ for c in WITH_OUT])
def test_written_stage_matches_sql(spark, data_root, folder, job, sql, key, scratch):
    path = f"{data_root}/{folder}"
    assert_same(job(spark, path, out=scratch), duck(path), sql, key=key, rel=1e-7, abs_=1e-9)


def test_ingest_checked_reads_every_line(spark, sf001):
    assert_same(stages.ingest_checked(spark, sf001), duck(sf001), stages.INGEST_CHECKED_SQL)


def test_quality_gate_passes_on_real_features(spark, sf001, scratch):
    rows = {r["check"]: r["passed"] for r in stages.quality_gate(spark, sf001, out=scratch).collect()}
    assert rows and all(rows.values())


def test_strict_cast_rejects_bad_text(spark):
    # A made-up line whose quantity text is unreadable.
    bad = spark.createDataFrame([("1", "A", "d", "x7", "2025-01-01 10:00:00", "1.5", "17850.0", "UK")],
                                ",".join(f"{c} string" for c in
                                         ["InvoiceNo", "StockCode", "Description", "Quantity",
                                          "InvoiceDate", "UnitPrice", "CustomerID", "Country"]))
    with pytest.raises(Exception):
        cleaning.strict_cast(bad).collect()
    good = bad.withColumn("Quantity", bad["Quantity"].substr(2, 1))
    row = cleaning.strict_cast(good).first()
    assert (row["Quantity"], row["CustomerID"]) == (7, 17850)


def test_artifact_roundtrip(spark, sf001, scratch):
    rows = {r["artifact"]: r["n_rows"] for r in stages.artifact_roundtrip(spark, sf001, out=scratch).collect()}
    assert rows["feature_order"] == 16 and rows["scaler"] == 9 and rows["model"] >= 2
    assert rows["history"] > 0 and rows["metrics"] == 1


def test_seed_catalog_only_fills_an_empty_catalog(spark, sf001, scratch):
    # A made-up seed file: one product with price, stock and description missing.
    path = f"{scratch}/seed.json"
    with open(path, "w", encoding="utf-8") as f:
        f.write('[{"stock_code": "X1", "name": "Taza de prueba", "total_sold_historico": 3}]')
    catalog = read_table(spark, sf001, "store_products")
    assert seed_catalog(spark, catalog, path) is catalog
    seeded = seed_catalog(spark, catalog.limit(0), path).collect()
    assert [(r["name"], r["price"], r["stock"], r["description"]) for r in seeded] == [
        ("Taza de prueba", 0.0, 0, "")]
