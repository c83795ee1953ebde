"""The credit-default recipe: entity, feature views, model feature order, constants."""

from __future__ import annotations

from pyspark.sql import types as T

from riskloom.operators.features import Entity, FeatureView

KEY = "SK_ID_CURR"
LABEL = "TARGET"

# The fixed as-of time stamped on the feature tables and asked for by the label spine.
AS_OF = "2018-01-01 00:00:00"

# DAYS_EMPLOYED value meaning "not employed".
DAYS_EMPLOYED_SENTINEL = 365243

APPLICATION_FEATURES = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "DAYS_BIRTH", "DAYS_EMPLOYED"]
BUREAU_FEATURES = [
    "bureau_credit_count",
    "bureau_credit_active_count",
    "bureau_credit_days_enddate_mean",
    "bureau_amt_credit_sum",
    "bureau_amt_credit_sum_overdue",
]
# Model input order: the application five, then the bureau five.
MODEL_FEATURES = APPLICATION_FEATURES + BUREAU_FEATURES

LOAN = Entity("loan", (KEY,))

APPLICATION_VIEW = FeatureView(
    "application_features",
    LOAN,
    T.StructType([
        T.StructField("AMT_INCOME_TOTAL", T.FloatType()),
        T.StructField("AMT_CREDIT", T.FloatType()),
        T.StructField("AMT_ANNUITY", T.FloatType()),
        T.StructField("DAYS_BIRTH", T.LongType()),
        T.StructField("DAYS_EMPLOYED", T.LongType()),
    ]),
)

BUREAU_VIEW = FeatureView(
    "bureau_agg_features",
    LOAN,
    T.StructType([
        T.StructField("bureau_credit_count", T.LongType()),
        T.StructField("bureau_credit_active_count", T.LongType()),
        T.StructField("bureau_credit_days_enddate_mean", T.FloatType()),
        T.StructField("bureau_amt_credit_sum", T.FloatType()),
        T.StructField("bureau_amt_credit_sum_overdue", T.FloatType()),
    ]),
)

EMPLOYER_GROUP = Entity("employer_group", ("NAME_INCOME_TYPE", "ORGANIZATION_TYPE"))

# Features of whole months, known from the start of the next.
MONTHLY_REPORTS_VIEW = FeatureView(
    "monthly_reports",
    LOAN,
    T.StructType([T.StructField("reports", T.LongType()), T.StructField("overdue", T.DoubleType())]),
    timestamp_field="known_from",
)
MONTHLY_GROUP_VIEW = FeatureView(
    "monthly_group",
    EMPLOYER_GROUP,
    T.StructType([T.StructField("applications", T.LongType()), T.StructField("mean_credit", T.DoubleType())]),
    timestamp_field="known_from",
)

# Declared schema of the application feature table as the view stores it.
APPLICATION_TABLE_SCHEMA = T.StructType(
    [T.StructField(KEY, T.LongType()), *APPLICATION_VIEW.schema.fields,
     T.StructField("event_timestamp", T.TimestampType())]
)

TRAINING_FEATURE_REFS = [f"application_features:{f}" for f in APPLICATION_FEATURES] + [
    f"bureau_agg_features:{f}" for f in BUREAU_FEATURES
]

MODEL_NAME = "credit_default_mlp"
