"""Feature upkeep, lag ranking and weekly forecasts."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopcast.functions.stats import chi2_sf, t_quantile
from shopcast.operators.cleaning import clean_lines
from shopcast.operators.features import demand_features
from shopcast.operators.lags import lag_errors, rank_lags
from shopcast.operators.weekly import forecast_next_week
from shopcast.plans import refresh, restock, scores
from shopcast.plans.demand import load_clean_lines, product_day_rows
from shopcast.sources.tables import SCHEMAS
from tests.frames import assert_same, duck, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_matches_full_rebuild(spark, data_root, folder, scratch):
    path = f"{data_root}/{folder}"
    got = refresh.demand_feature_refresh(spark, path, out=scratch)
    assert_same(got, duck(path), refresh.DEMAND_FEATURE_REFRESH_SQL, key=["stock_code", "day"],
                min_rows=1 if folder != "odd" else 0)
    table = refresh.current_features(spark, f"{scratch}/demand_feature_generations")
    rebuilt = demand_features(load_clean_lines(spark, path))
    assert sorted(map(str, spark_rows(table)[1])) == sorted(map(str, spark_rows(rebuilt)[1]))


def _line(code, day, quantity, loaded):
    at = dt.datetime(2025, 1, 1, 10) + dt.timedelta(days=day)
    return (f"{code}{day}", code, "d", quantity, at, 1.0, 1, "X", dt.datetime(2025, 6, loaded))


def test_late_repeated_and_untouched_lines(spark, scratch):
    old = [_line("late", d, 5, 1) for d in range(1, 32)] + [_line("again", d, 5, 1) for d in range(32)]
    old += [_line("quiet", d, 5, 1) for d in range(32)]
    # A late first day, a repeat of an old line, a line that is not clean.
    new = [_line("late", 0, 7, 2), _line("again", 3, 5, 2), _line("quiet", 40, -1, 2)]
    lines = spark.createDataFrame(old + new, SCHEMAS["invoice_lines"])
    is_new = F.col("loaded_at") >= F.lit("2025-06-02 00:00:00+00:00").cast("timestamp")
    refresh.write_generation(demand_features(clean_lines(lines.where(~is_new))), scratch + "/t", 0)
    changed = refresh.refresh(lines, is_new, scratch + "/t", 1).orderBy("day").collect()
    assert [tuple(r) for r in changed] == [
        ("late", dt.date(2025, 1, 31), "added", None, 5)]
    written = spark.read.parquet(scratch + "/t").where("generation = 1")
    assert {r[0] for r in written.select("stock_code").distinct().collect()} == {"late", "again"}
    # Without new lines nothing changes, and the table stays as it is.
    before = spark_rows(refresh.current_features(spark, scratch + "/t"))
    assert refresh.refresh(lines, F.lit(False), scratch + "/t", 2).collect() == []
    assert sorted(spark_rows(refresh.current_features(spark, scratch + "/t"))[1]) == sorted(before[1])


def test_refresh_joins_product_days_not_lines(spark, monkeypatch, scratch):
    lines = spark.createDataFrame([_line("a", d, 5, 1) for d in range(32)], SCHEMAS["invoice_lines"])
    written = []
    monkeypatch.setattr(refresh, "write_generation", lambda features, path, generation: written.append(features))
    demand_features(clean_lines(lines)).write.parquet(scratch + "/t/generation=1")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Small tables would be broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        refresh.refresh(lines, F.lit(True), scratch + "/t", 1)
        plan = written[0]._jdf.queryExecution().optimizedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    join = next(i for i, step in enumerate(plan) if "Join LeftSemi" in step)
    summed = next(i for i, step in enumerate(plan) if "Aggregate" in step and "sum(Quantity" in step)
    assert join < summed


def _plain_lags(series, n_lags=30):
    """Mean rank and RMSE per lag, and the Friedman p-value, by loops over each product's series."""
    ranks, rmse, ties = [0.0] * n_lags, [0.0] * n_lags, 0
    used = {code: s for code, s in series.items() if len(s) > n_lags}
    for s in used.values():
        errors = [sum((s[i] - s[i - k]) ** 2 for i in range(n_lags, len(s))) for k in range(1, n_lags + 1)]
        order = sorted(errors)
        for k, e in enumerate(errors):
            places = [i for i, x in enumerate(order, 1) if x == e]
            ranks[k] += sum(places) / len(places)
            rmse[k] += math.sqrt(e / (len(s) - n_lags))
        ties += sum(order.count(e) ** 3 - order.count(e) for e in set(order))
    n, k = len(used), n_lags
    statistic = (12 / (n * k * (k + 1)) * sum(r * r for r in ranks) - 3 * n * (k + 1)) / (1 - ties / (n * k * (k * k - 1)))
    return n, [r / n for r in ranks], [r / n for r in rmse], chi2_sf(statistic, k - 1)


def test_lags_match_plain_ranking(spark, sf001):
    series = defaultdict(list)
    for r in product_day_rows(spark, sf001).orderBy("stock_code", "day").collect():
        series[r.stock_code].append(r.quantity)
    n, ranks, rmse, p = _plain_lags(series)
    got = scores.lag_selection(spark, sf001).orderBy("lag").collect()
    assert [r.lag for r in got] == list(range(1, 31))
    assert {r.n_products for r in got} == {n} and got[0].p_value == pytest.approx(p, rel=1e-6)
    assert [r.mean_rank for r in got] == pytest.approx(ranks)
    assert [r.mean_rmse for r in got] == pytest.approx(rmse)
    width = 1.959964 * math.sqrt(30 * 31 / (6 * n))
    assert [r.worse_than_best for r in got] == [p < 0.05 and r - min(ranks) > width for r in ranks]


def test_lags_without_enough_products(spark):
    days = [("a", dt.date(2025, 1, 1) + dt.timedelta(days=i), i % 7) for i in range(40)]
    daily = spark.createDataFrame(days, "stock_code string, day date, quantity long")
    one = rank_lags(lag_errors(daily)).orderBy("mean_rank").collect()
    assert len(one) == 30 and one[0].lag in (7, 14, 21, 28) and one[0].mean_rmse == 0
    assert all(r.p_value is None and not r.worse_than_best for r in one)
    none = rank_lags(lag_errors(daily.limit(0))).collect()
    assert len(none) == 30 and {(r.n_products, r.mean_rank) for r in none} == {(0, None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weekly_forecast_beats_the_week_before(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = {r.stock_code: r for r in restock.weekly_restock_forecast(spark, path).collect()}
    facts = duck(path).execute("""
        WITH c AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM invoice_lines
          WHERE Description IS NOT NULL AND CustomerID IS NOT NULL AND UnitPrice > 0 AND InvoiceDate IS NOT NULL
            AND Quantity > 0 AND NOT starts_with(InvoiceNo, 'C')),
        d AS (SELECT StockCode, Quantity, (SELECT max(InvoiceDate::DATE) FROM c) - InvoiceDate::DATE AS age FROM c)
        SELECT p.stock_code, p.stock, coalesce(sum(Quantity) FILTER (age < 7), 0),
               coalesce(sum(Quantity) FILTER (age BETWEEN 7 AND 13), 0)
        FROM (SELECT stock_code, sum(stock) AS stock FROM store_products WHERE stock_code IS NOT NULL GROUP BY 1) p
        LEFT JOIN d ON d.StockCode = p.stock_code GROUP BY 1, 2""").fetchall()
    assert {c: (r.stock, r.last_week_units) for c, r in got.items()} == {c: (s, u) for c, s, u, _ in facts}
    for r in got.values():
        assert 0 <= r.last_week_forecast < math.inf and 0 <= r.next_week_forecast < math.inf
        assert r.shortage == max(0, r.next_week_forecast - r.stock)
    if folder == "sf0.01":
        ours = sum((math.log1p(got[c].last_week_forecast) - math.log1p(u)) ** 2 for c, _, u, _ in facts)
        assert ours < sum((math.log1p(before) - math.log1p(u)) ** 2 for _, _, u, before in facts)


def test_weekly_forecast_ignores_later_days(spark):
    rng = random.Random(9)
    end = dt.date(2025, 6, 1)
    rows = [(c, end - dt.timedelta(days=i), rng.randint(1, 9)) for c in "abcdef" for i in range(0, 150, rng.randint(1, 9))]
    schema = "stock_code string, day date, quantity long"
    later = [("a", end + dt.timedelta(days=3), 10_000)]

    def forecast(data):
        return {r[0]: r[1] for r in forecast_next_week(spark.createDataFrame(data, schema), end).collect()}

    assert forecast(rows) == pytest.approx(forecast(rows + later))
    short = forecast([r for r in rows if r[1] > end - dt.timedelta(days=20)])
    assert all(0 <= f < 100 for f in short.values())
    assert forecast_next_week(spark.createDataFrame([], schema), end).collect() == []


@pytest.mark.parametrize("dof,expected", [(199, 1.971957), (201, 1.971837), (1000, 1.962339), (10 ** 7, 1.959964)])
def test_t_quantile_of_many_degrees(dof, expected):
    assert t_quantile(0.975, dof) == pytest.approx(expected, abs=1e-6)
    assert t_quantile(0.025, dof) == pytest.approx(-expected, abs=1e-6)
