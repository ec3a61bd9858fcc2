import pytest

from shopcast.plans import training
from tests.frames import assert_same, duck

CASES = [
    (training.training_set_build, training.TRAINING_SET_BUILD_SQL, ["stock_code", "day"]),
    (training.sequence_set_build, training.SEQUENCE_SET_BUILD_SQL, ["split", "stock_code", "day"]),
    (training.expanding_folds, training.EXPANDING_FOLDS_SQL, ["fold", "stock_code", "day"]),
    (training.shuffled_folds, training.SHUFFLED_FOLDS_SQL, ["stock_code", "day"]),
    (training.seeded_sample, training.SEEDED_SAMPLE_SQL, ["split", "stock_code", "day"]),
    (training.forecastable_products, training.FORECASTABLE_PRODUCTS_SQL, ["stock_code"]),
    (training.forecast_inputs, training.FORECAST_INPUTS_SQL, ["request_id"]),
    (training.feature_drift, training.FEATURE_DRIFT_SQL, ["feature"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_training_job_matches_sql(spark, data_root, folder, job, sql, key, scratch):
    path = f"{data_root}/{folder}"
    assert_same(job(spark, path, out=scratch), duck(path), sql, key=key, rel=1e-7, abs_=1e-9)


def test_missing_split_is_an_error(spark, scratch):
    path = f"{scratch}/splits"
    spark.createDataFrame([("a", "train")], "stock_code string, split string") \
        .write.partitionBy("split").parquet(path)
    with pytest.raises(ValueError, match="val, test"):
        training.load_training_set(spark, path)
