import itertools
import math

import pytest

from shopcast.functions.stats import signed_rank_cdf
from shopcast.operators import compare
from shopcast.plans import scores
from shopcast.sources.tables import SCHEMAS
from tests.frames import assert_same, duck

# Fold RMSE of six forecasters over five folds, with the statistics published for them.
FOLD_RMSE = {
    "mlp": [59.62781497220383, 51.392000304643716, 66.84581723077369, 56.13783304357343,
            63.03369402177894],
    "lstm": [74.84720438270391, 58.061103992905615, 83.27290940880023, 67.094062935926,
             74.62646237574678],
    "gru": [75.2460157790763, 58.22951163620235, 83.02220206159464, 67.69651659705247,
            74.89055491077463],
    "cnn_lstm": [74.86442824992054, 58.06296883220298, 83.45060173352556, 67.28472979273418,
                 74.6434362695408],
    "cnn_gru": [75.49501031214746, 58.05069805714549, 83.17621777362204, 67.59598210600242,
                75.1456788303559],
    "tft": [68.3245214719796, 58.828654131086495, 76.02688604923755, 84.65906464497762,
            86.77477357000132],
}


@pytest.fixture(scope="module")
def folds(spark):
    rows = [("all", f"f{i + 1}", i + 1, m, 0.0, 0.0, v, 0.0, 0.0, 0.0, 0.0, 0.0, 1)
            for m, vals in FOLD_RMSE.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, SCHEMAS["model_scores"])


def test_published_statistics(folds):
    long = compare.long_scores(folds)
    ranked = compare.used_blocks(long)
    ranks = {r["model"]: r["mean_rank"] for r in compare.average_ranks(ranked).collect()}
    assert ranks == pytest.approx({"mlp": 1.0, "lstm": 3.0, "cnn_lstm": 4.0, "cnn_gru": 4.2,
                                   "gru": 4.4, "tft": 4.4})
    test = compare.friedman(long, ranked).first()
    assert test["statistic"] == pytest.approx(12.657143, abs=1e-6)
    assert test["p_value"] == pytest.approx(0.026813, abs=1e-6)
    assert test["critical_difference"] == pytest.approx(3.372165, abs=1e-6)
    ranks_df = compare.average_ranks(ranked)
    differ = {(r["model_a"], r["model_b"]) for r in
              compare.nemenyi_pairs(ranks_df, compare.friedman(long, ranked)).collect()
              if r["significant"]}
    assert differ == {("gru", "mlp"), ("mlp", "tft")}
    wil = {(r["model_a"], r["model_b"]): r for r in compare.wilcoxon_pairs(long).collect()}
    pair = wil[("cnn_gru", "cnn_lstm")]
    assert (pair["statistic"], pair["p_value"]) == (3.0, pytest.approx(0.3125))
    eff = {(r["model_a"], r["model_b"]): r for r in compare.effect_sizes(long).collect()}
    assert eff[("cnn_gru", "cnn_lstm")]["cohens_d"] == pytest.approx(0.621857, abs=1e-6)
    assert eff[("cnn_gru", "cnn_lstm")]["paired_delta"] == pytest.approx(0.04)
    ci = {r["model"]: r for r in compare.confidence_intervals(long).collect()}
    assert ci["mlp"]["std"] == pytest.approx(5.988851, abs=1e-6)
    assert (ci["mlp"]["lower"], ci["mlp"]["upper"]) == (pytest.approx(51.971291, abs=1e-6),
                                                        pytest.approx(66.843573, abs=1e-6))
    order = [r["model"] for r in compare.mean_score_ranking(long).orderBy("rank").collect()]
    assert order == ["mlp", "lstm", "cnn_lstm", "gru", "cnn_gru", "tft"]
    summary = {(r["model"], r["metric"]): r for r in compare.score_summary(folds).collect()}
    assert summary[("mlp", "rmse")]["mean"] == pytest.approx(59.407432, abs=1e-6)
    assert summary[("mlp", "rmse")]["std"] == pytest.approx(5.356591, abs=1e-6)


def test_signed_rank_law_matches_enumeration():
    for n in range(1, 11):
        sums = [sum(r for r, s in zip(range(1, n + 1), signs) if s)
                for signs in itertools.product([0, 1], repeat=n)]
        for t in range(0, n * (n + 1) // 2 + 1, 3):
            assert signed_rank_cdf(t, n) == pytest.approx(sum(s <= t for s in sums) / 2 ** n)


def _brute_wilcoxon(diffs):
    big_n = len(diffs)
    absd = [abs(d) for d in diffs]
    ranks = [sum(1 for y in absd if y < x) + (sum(1 for y in absd if y == x) + 1) / 2 for x in absd]
    wp = sum(r for r, d in zip(ranks, diffs) if d > 0)
    wn = sum(r for r, d in zip(ranks, diffs) if d < 0)
    z0 = sum(1 for d in diffs if d == 0)
    nz = [x for x in absd if x != 0]
    ties = [nz.count(v) for v in set(nz)]
    n = big_n - z0
    stat = min(wp, wn)
    if n == 0:
        return stat, 1.0
    if n <= 50 and z0 == 0 and max(ties) == 1:
        count = sum(1 for signs in itertools.product([0, 1], repeat=n)
                    if sum(r for r, s in zip(range(1, n + 1), signs) if s) <= stat) if n <= 16 \
            else None
        if count is not None:
            return stat, min(1.0, 2 * count / 2 ** n)
        return stat, None
    m = (big_n * (big_n + 1) - z0 * (z0 + 1)) / 4
    var = (big_n * (big_n + 1) * (2 * big_n + 1) - z0 * (z0 + 1) * (2 * z0 + 1)) / 24 \
        - sum(t ** 3 - t for t in ties) / 48
    z = (stat - m) / math.sqrt(var)
    return stat, min(1.0, math.erfc(abs(z) / math.sqrt(2)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_wilcoxon_matches_brute_force(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    con = duck(path)
    rows = con.execute("WITH " + scores._PAIRED + " SELECT segment, model_a, model_b, d FROM pd").fetchall()
    groups = {}
    for seg, a, b, d in rows:
        groups.setdefault((seg, a, b), []).append(d)
    got = {(r["segment"], r["model_a"], r["model_b"]): r for r in scores.wilcoxon_pairs(spark, path).collect()}
    checked = 0
    for key, diffs in groups.items():
        stat, p = _brute_wilcoxon(diffs)
        assert got[key]["n_pairs"] == len(diffs)
        assert got[key]["statistic"] == pytest.approx(stat)
        if p is not None:
            assert got[key]["p_value"] == pytest.approx(p, rel=1e-9, abs=1e-12)
            checked += 1
    assert checked > 0


CASES = [
    (scores.score_summary, scores.SCORE_SUMMARY_SQL, ["segment", "model", "metric"]),
    (scores.score_pivot, scores.SCORE_PIVOT_SQL, ["segment", "block"]),
    (scores.average_ranks, scores.AVERAGE_RANKS_SQL, ["segment", "model"]),
    (scores.effect_sizes, scores.EFFECT_SIZES_SQL, ["segment", "model_a", "model_b"]),
    (scores.mean_score_ranking, scores.MEAN_SCORE_RANKING_SQL, ["segment", "model"]),
    (scores.model_leaderboard, scores.MODEL_LEADERBOARD_SQL, ["segment", "model"]),
    (scores.regression_metrics, scores.REGRESSION_METRICS_SQL, ["model"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_scores_match_sql(spark, data_root, folder, job, sql, key):
    path = f"{data_root}/{folder}"
    assert_same(job(spark, path), duck(path), sql, key=key, rel=1e-7, abs_=1e-9)


def test_significance_matrix_is_symmetric(spark, sf001):
    rows = scores.significance_matrix(spark, sf001).collect()
    cells = {(r["segment"], r["row_model"], r["col_model"]): r["p_adjusted"] for r in rows}
    assert cells and all(cells[(s, b, a)] == p for (s, a, b), p in cells.items())
    assert all(p == 1.0 for (s, a, b), p in cells.items() if a == b)


def test_lag_forecast_comparison_runs(spark, sf001):
    got = scores.lag_forecast_comparison(spark, sf001).collect()
    assert got and all(r["best_model"] in scores.NAIVE_FORECASTS for r in got if r["n_blocks"])


def test_leaderboard_orders(spark, folds):
    default = {r["model"]: r["rank"] for r in compare.leaderboard(folds).collect()}
    assert default["mlp"] == 1
    by_r2 = compare.leaderboard(folds, "r2_rmse_mae_mape_time").collect()
    assert sorted(r["rank"] for r in by_r2) == list(range(1, 7))
