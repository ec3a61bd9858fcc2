"""Writers and checked read-backs of job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopcast.session import work_path


def output_path(spark: SparkSession, out: str | None, name: str) -> str:
    """``out/name`` when an output folder is given, else a new folder under the
    session's shared checkpoint root."""
    return f"{out.rstrip('/')}/{name}" if out else work_path(spark, name)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> str:
    """Write Parquet to a path that must not exist yet: no job removes data it did
    not create."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the written table (lineage cut at the file)."""
    schema = df.schema
    write_parquet(df, path, partition_by)
    reloaded = df.sparkSession.read.schema(schema).parquet(path)
    return reloaded.select(*schema.fieldNames())


# Text and times are kept exactly: blanks at either end, line breaks, quotes, the difference
# between null and empty, and microseconds.
CSV_OPTIONS = {"nullValue": "\\N", "emptyValue": "", "escape": "\"", "multiLine": "true",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
               "header": "true", "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists",
              partition_by: list[str] | None = None) -> str:
    """UTF-8 CSV with a header line."""
    writer = df.write.mode(mode).options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).json(path)
    return path
