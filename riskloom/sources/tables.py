"""Declared schemas of the raw inputs, and readers that apply them.

Reading with a declared schema skips inference, keeps types stable across files
and lets Parquet prune to the columns a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _D, _S, _I, _TS = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


APPLICATION_TEST = _schema(
    ("SK_ID_CURR", _L), ("NAME_CONTRACT_TYPE", _S), ("CODE_GENDER", _S),
    ("AMT_INCOME_TOTAL", _D), ("AMT_CREDIT", _D), ("AMT_ANNUITY", _D), ("AMT_GOODS_PRICE", _D),
    ("DAYS_BIRTH", _L), ("DAYS_EMPLOYED", _L), ("NAME_INCOME_TYPE", _S), ("ORGANIZATION_TYPE", _S),
    ("updated_at", _TS),
)

APPLICATION_TRAIN = T.StructType(
    [APPLICATION_TEST.fields[0], T.StructField("TARGET", _I, True), *APPLICATION_TEST.fields[1:]]
)

BUREAU = _schema(
    ("SK_ID_CURR", _L), ("SK_ID_BUREAU", _L), ("CREDIT_ACTIVE", _S), ("CREDIT_CURRENCY", _S),
    ("CREDIT_TYPE", _S), ("DAYS_CREDIT", _L), ("CREDIT_DAY_OVERDUE", _L), ("DAYS_CREDIT_ENDDATE", _D),
    ("AMT_CREDIT_SUM", _D), ("AMT_CREDIT_SUM_DEBT", _D), ("AMT_CREDIT_SUM_OVERDUE", _D),
    ("reported_at", _TS),
)

PREDICTION_REQUESTS = _schema(
    ("request_id", _L), ("received_at", _TS), ("endpoint", _S), ("SK_ID_CURR", _L), ("body", _S),
)

LOG_MESSAGES = _schema(("msg_id", _L), ("queued_at", _TS), ("body", _S))

METRIC_SAMPLES = _schema(("metric", _S), ("instance", _S), ("le", _D), ("ts", _TS), ("value", _D))

API_ACCESS_LOG = _schema(
    ("ts", _TS), ("instance", _S), ("handler", _S), ("method", _S), ("status", _S), ("duration_s", _D),
)

SCORED_APPLICANTS = _schema(("msg_id", _L), ("position", _L), ("SK_ID_CURR", _L))

LOAN_OUTCOMES = _schema(("SK_ID_CURR", _L), ("defaulted", _I), ("recorded_at", _TS))

_DA = T.ArrayType(_D)
MODEL_REGISTRY = _schema(
    ("model_name", _S), ("version", _L), ("created_at", _TS), ("run_id", _S),
    ("feature_order", T.ArrayType(_S)), ("scaler_mean", _DA), ("scaler_scale", _DA),
    ("w1", _DA), ("b1", _DA), ("w2", _DA), ("b2", _DA), ("w3", _DA), ("b3", _DA),
)

MODEL_ALIASES = _schema(("model_name", _S), ("alias", _S), ("version", _L), ("assigned_at", _TS))

SCHEMAS: dict[str, T.StructType] = {
    "application_train": APPLICATION_TRAIN,
    "application_test": APPLICATION_TEST,
    "bureau": BUREAU,
    "prediction_requests": PREDICTION_REQUESTS,
    "log_messages": LOG_MESSAGES,
    "scored_applicants": SCORED_APPLICANTS,
    "loan_outcomes": LOAN_OUTCOMES,
    "metric_samples": METRIC_SAMPLES,
    "api_access_log": API_ACCESS_LOG,
    "model_registry": MODEL_REGISTRY,
    "model_aliases": MODEL_ALIASES,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table (``<source_dir>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None):
    """Read a folder of Parquet files of one input table as a stream.

    ``max_files_per_trigger`` bounds each micro-batch; landing files of at most
    ``k`` rows with a bound of 1 gives batches of at most ``k`` rows.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)
