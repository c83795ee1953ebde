"""Raw headered CSV exports of the application and bureau tables.

By default the declared schemas are applied, which skips Spark's inference pass
(a full extra scan) and keeps types stable; ``infer=True`` reads like an ad-hoc
export with ``inferSchema``. Timestamps are ISO-8601 with microseconds and zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.tables import SCHEMAS

RAW_TABLES = ("application_train", "application_test", "bureau")
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "false",
    "mode": "PERMISSIVE",
}


def read_csv_table(spark: SparkSession, path: str, name: str, infer: bool = False) -> DataFrame:
    """Read one exported table (a file or a folder of part files)."""
    reader = spark.read.options(**_CSV_OPTIONS)
    reader = reader.option("inferSchema", "true") if infer else reader.schema(SCHEMAS[name])
    return reader.csv(path)


def read_csv_exports(spark: SparkSession, folder: str, tables: Sequence[str] = RAW_TABLES,
                     infer: bool = False) -> dict[str, DataFrame]:
    """Read ``<folder>/<name>.csv`` for each table."""
    return {t: read_csv_table(spark, f"{folder.rstrip('/')}/{t}.csv", t, infer) for t in tables}


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write a table as headered CSV that :func:`read_csv_table` reads back unchanged."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
