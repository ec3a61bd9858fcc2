import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopcast.operators.ordering import positions


@pytest.fixture()
def many_pieces(spark):
    """Keep every range partition apart so one key spans many pieces."""
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def _events(spark):
    # One hot key with most of the rows, a few small ones, and nulls in the value.
    rows = [("hot", i, (i * 7919) % 23 - 11, None if i % 5 else f"s{i % 3}") for i in range(4000)]
    rows += [(f"k{j}", i, (i * 31) % 7 - 3, None if i % 2 else f"s{i}") for j in range(5)
             for i in range(40)]
    return spark.createDataFrame(rows, "key string, t long, delta long, status string")


def test_positions_match_row_number(many_pieces):
    df = _events(many_pieces)
    got = positions(df, ["t"], partition_by=["key"]).select("key", "t", "position")
    ref = df.withColumn("rn", F.row_number().over(Window.partitionBy("key").orderBy("t")))
    diff = got.join(ref, ["key", "t"]).filter(F.col("position") != F.col("rn"))
    assert got.count() == df.count() and diff.count() == 0
    whole = positions(df, ["key", "t"], start=0).agg(F.min("position"), F.max("position"),
                                                     F.countDistinct("position")).first()
    assert tuple(whole) == (0, df.count() - 1, df.count())


def test_positions_split_a_repeated_value_across_partitions(many_pieces):
    # A third of the rows share one value; their positions must still be spread.
    df = many_pieces.range(3000).selectExpr("CASE WHEN id % 3 = 0 THEN 7 ELSE id END AS v")
    got = positions(df, ["v"], start=0)
    assert got.agg(F.countDistinct("position")).first()[0] == 3000
    sevens = got.filter("v = 7").agg(F.min("position"), F.max("position")).first()
    below, n_sevens = df.filter("v < 7").count(), df.filter("v = 7").count()
    assert tuple(sevens) == (below, below + n_sevens - 1)
    ranged = (df.withColumn("_tie", F.monotonically_increasing_id())
              .repartitionByRange("v", "_tie").filter("v = 7")
              .select(F.spark_partition_id().alias("p")).distinct().count())
    assert ranged > 1
