"""Entities, feature views and the rollups that fill them.

A feature view is a named, typed projection of a source that has an entity key
and an event-time column. Views are plain dataclasses over ``StructType`` so
that jobs can project, select and retrieve features by name.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Entity:
    """A named join key, e.g. the applicant keyed by ``SK_ID_CURR``."""

    name: str
    join_keys: tuple[str, ...]


@dataclass(frozen=True)
class FeatureView:
    """Named, typed features of one entity read from one source."""

    name: str
    entity: Entity
    schema: T.StructType
    timestamp_field: str = "event_timestamp"
    description: str = field(default="", compare=False)

    @property
    def feature_names(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def project_view(source: DataFrame, view: FeatureView) -> DataFrame:
    """Expose a source as the view's keys, event time and typed features."""
    return source.select(
        *[F.col(k) for k in view.entity.join_keys],
        F.col(view.timestamp_field),
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in view.schema.fields],
    )


def resolve_feature_refs(views: Sequence[FeatureView], refs: Sequence[str]) -> list[tuple[FeatureView, str]]:
    """Turn ``'view:feature'`` references into (view, feature) pairs.

    Unknown views or features and two references with the same bare name raise,
    because the output uses bare feature names.
    """
    by_name = {v.name: v for v in views}
    out: list[tuple[FeatureView, str]] = []
    seen: set[str] = set()
    for ref in refs:
        view_name, sep, feature = ref.partition(":")
        if not sep or view_name not in by_name:
            raise ValueError(f"unknown feature view in reference {ref!r}")
        view = by_name[view_name]
        if feature not in view.feature_names:
            raise ValueError(f"view {view_name!r} has no feature {feature!r}")
        if feature in seen:
            raise ValueError(f"feature name {feature!r} is selected twice")
        seen.add(feature)
        out.append((view, feature))
    return out


def stamp_event_time(df: DataFrame, as_of: Column, name: str = "event_timestamp") -> DataFrame:
    """Add a constant as-of time to every row."""
    return df.withColumn(name, as_of.cast("timestamp"))


def fill_missing(df: DataFrame, columns: Sequence[str], value: float = 0.0) -> DataFrame:
    """Replace NULL (and NaN) with ``value`` in the given columns, keeping their types."""
    return df.select(
        *[
            (F.coalesce(F.nanvl(F.col(c), F.lit(value)) if _is_fractional(df, c) else F.col(c), F.lit(value))
             .cast(df.schema[c].dataType).alias(c))
            if c in columns else F.col(c)
            for c in df.columns
        ]
    )


def _is_fractional(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType))


def feature_vector(order: Sequence[str]) -> Column:
    """Pack columns in a fixed order as ``array<float>``."""
    return F.array(*[F.col(c).cast("float") for c in order])


# --- bureau-style rollups ----------------------------------------------------

def credit_count(col: str = "SK_ID_BUREAU") -> Column:
    """Rows with a non-NULL credit id; repeats and re-reports count again."""
    return F.count(F.col(col))


def exact_match_count(col: str = "CREDIT_ACTIVE", value: str = "Active") -> Column:
    """Rows whose value equals ``value`` exactly (case and white space matter); NULL adds 0."""
    return F.count_if(F.coalesce(F.col(col) == F.lit(value), F.lit(False)))


def rollup_per_key(
    rows: DataFrame,
    key: str,
    *,
    count_col: str = "SK_ID_BUREAU",
    status_col: str = "CREDIT_ACTIVE",
    active_value: str = "Active",
    mean_col: str = "DAYS_CREDIT_ENDDATE",
    sum_cols: Sequence[str] = ("AMT_CREDIT_SUM", "AMT_CREDIT_SUM_OVERDUE"),
    names: Sequence[str] = (
        "bureau_credit_count",
        "bureau_credit_active_count",
        "bureau_credit_days_enddate_mean",
        "bureau_amt_credit_sum",
        "bureau_amt_credit_sum_overdue",
    ),
) -> DataFrame:
    """One row per key with a count, an exact-match count, a mean and sums, in one pass.

    ``avg`` skips NULLs and ``sum`` of an all-NULL group stays NULL. The hash
    aggregate combines on the map side, so a hot key costs one partial row per task.
    """
    aggs = [
        credit_count(count_col),
        exact_match_count(status_col, active_value),
        F.avg(F.col(mean_col)),
        *[F.sum(F.col(c)) for c in sum_cols],
    ]
    return rows.groupBy(key).agg(*[a.alias(n) for a, n in zip(aggs, names)])
