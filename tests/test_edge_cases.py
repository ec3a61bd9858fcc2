import math

import pytest

from shopcast.functions.text import with_items
from shopcast.operators import compare, inventory, prepare
from shopcast.sources.tables import SCHEMAS


def test_unseen_category_gets_first_code_and_flag(spark):
    train = spark.createDataFrame([("b",), ("a",), ("10",), ("2",)], "stock_code string")
    d = prepare.fit_dictionaries(train, ["stock_code"])
    codes = {r["value"]: r["code"] for r in d.collect()}
    assert codes == {"10": 0, "2": 1, "a": 2, "b": 3}  # code-point order: "10" before "2"
    new = spark.createDataFrame([("a",), ("zz",)], "stock_code string")
    got = {r["stock_code"]: (r["stock_code_code"], r["stock_code_unseen"])
           for r in prepare.apply_dictionaries(new, d, ["stock_code"]).collect()}
    assert got == {"a": (2, False), "zz": (0, True)}


def _scores(spark, rows):
    full = [(seg, block, 1, model, 0.0, 0.0, v, 0.0, 0.0, 0.0, 0.0, 0.0, 1)
            for seg, block, model, v in rows]
    return compare.long_scores(spark.createDataFrame(full, SCHEMAS["model_scores"]))


def test_ties_share_ranks_and_incomplete_blocks_are_skipped(spark):
    long = _scores(spark, [
        ("s", "b1", "a", 1.0), ("s", "b1", "b", 1.0), ("s", "b1", "c", 3.0),
        ("s", "b2", "a", 2.0), ("s", "b2", "b", 1.0), ("s", "b2", "c", 3.0),
        ("s", "b3", "a", 1.0), ("s", "b3", "b", 2.0),              # lacks model c
        ("s", "b4", "a", 1.0), ("s", "b4", "b", None), ("s", "b4", "c", 2.0),  # null score
    ])
    ranked = compare.used_blocks(long)
    assert {r["block"] for r in ranked.collect()} == {"b1", "b2"}
    ranks = {(r["block"], r["model"]): r["rank"] for r in ranked.collect()}
    assert ranks[("b1", "a")] == ranks[("b1", "b")] == 1.5 and ranks[("b1", "c")] == 3.0
    test = compare.friedman(long, ranked).first()
    # Rank sums a=3.5, b=2.5, c=6; tie correction 1 - 6 / (2*3*8).
    raw = 12 / (2 * 3 * 4) * (3.5 ** 2 + 2.5 ** 2 + 6 ** 2) - 3 * 2 * 4
    assert test["statistic"] == pytest.approx(raw / (1 - 6 / 48))
    assert test["n_blocks"] == 2 and test["k_models"] == 3


def test_zero_difference_is_ranked_then_dropped(spark):
    # d = a - b over four blocks: 0, 1, -2, 3 -> ranks of |d| 1, 2, 3, 4.
    long = _scores(spark, [("s", f"b{i}", m, v) for i, (x, y) in enumerate(
        [(5.0, 5.0), (6.0, 5.0), (3.0, 5.0), (8.0, 5.0)]) for m, v in (("a", x), ("b", y))])
    row = compare.wilcoxon_pairs(long).first()
    assert row["n_pairs"] == 4 and row["statistic"] == 3.0   # W+ = 2 + 4, W- = 3
    # Pratt with one zero: normal form, mean (4*5 - 1*2) / 4 = 4.5.
    var = (4 * 5 * 9 - 1 * 2 * 3) / 24
    z = (3.0 - 4.5) / var ** 0.5
    assert row["p_value"] == pytest.approx(math.erfc(abs(z) / 2 ** 0.5))
    eff = compare.effect_sizes(long).first()
    assert eff["paired_delta"] == pytest.approx((2 - 1) / 16)
    # All 16 (a_i, b_j) pairs: b is always 5; a > 5 twice, a < 5 once, four per a value.
    assert eff["cliffs_delta"] == pytest.approx((2 * 4 - 1 * 4) / 16)


def test_order_kpis_of_no_orders(spark):
    row = inventory.order_kpis(spark.createDataFrame([], SCHEMAS["inventory_orders"])).first()
    assert tuple(row) == (0, 0, 0.0, 0.0, None)


def test_items_followed_by_other_fields_are_malformed(spark):
    good = '[{"name": "a", "quantity": 1, "price": 2.5}]'
    texts = [good, good + ',"z":0', good + ',"v":[]', good + "]", " " + good + " "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, items string")
    found = [(r["_items_status"], len(r["_items"])) for r in with_items(df).orderBy("id").collect()]
    assert found == [("ok", 1), ("malformed", 0), ("malformed", 0), ("malformed", 0), ("ok", 1)]


def test_more_models_than_the_table_has(spark):
    rows = [("s", f"b{b}", f"m{m:02d}", float(m + b % 2)) for b in range(8) for m in range(12)]
    test = compare.friedman(spark.createDataFrame(rows, "segment string, block string, model string, value double")).first()
    assert test["critical_difference"] == pytest.approx(1.959964 * math.sqrt(12 * 13 / 48))
