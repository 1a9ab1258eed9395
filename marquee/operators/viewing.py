"""Filters, joins and aggregates over viewing sessions and their dimensions.

Aggregations run before joins wherever the semantics allow, so the joins see
one row per subscriber or title instead of one row per session, and every
aggregate is algebraic (sum, count, min, max, or a distinct count, which Spark
plans as a two-level aggregate) so partial aggregation happens in the map
tasks and a hot subscriber or title never reaches one reducer as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import utc_day

SESSION_COLUMNS = ["session_id", "subscriber_id", "content_id", "session_start",
                   "session_end", "session_date", "duration_minutes", "ingested_at"]


# ---------------------------------------------------------------- predicates

def flag_is(column: str, value: bool) -> Column:
    """Boolean equality; a NULL flag is neither true nor false."""
    return F.col(column) == F.lit(value)


def plan_is(plan: str = "premium", column: str = "subscription_plan") -> Column:
    """Case-insensitive plan equality without trimming."""
    return F.lower(F.col(column)) == F.lit(plan.lower())


def valid_duration(allow_zero: bool, column: str = "duration_minutes") -> Column:
    """Non-NULL, non-negative durations; zero kept only when ``allow_zero``."""
    c = F.col(column)
    return c.isNotNull() & ((c >= 0) if allow_zero else (c > 0))


def not_null(*columns: str) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def inactive_beyond(days_col: str, threshold_days: int) -> Column:
    """Post-aggregate predicate: idle strictly longer than the threshold, or never seen."""
    return (F.col(days_col) > threshold_days) | F.col(days_col).isNull()


# ---------------------------------------------------------------- aggregates

def watch_time_by_subscriber(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total minutes and row count (not distinct sessions) per subscriber."""
    return (sessions.groupBy(*by, "subscriber_id")
            .agg(F.sum("duration_minutes").alias("total_watch_time_minutes"),
                 F.count(F.lit(1)).alias("session_count")))


def watch_time_and_viewers_by_content(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total minutes and distinct subscribers per title."""
    return (sessions.groupBy(*by, "content_id")
            .agg(F.sum("duration_minutes").alias("total_watch_time_minutes"),
                 F.countDistinct("subscriber_id").alias("unique_viewers")))


def distinct_views_by_content(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One view is one distinct session id within a title."""
    return (sessions.groupBy(*by, "content_id")
            .agg(F.countDistinct("session_id").alias("view_count")))


def last_activity(sessions: DataFrame, key: str = "subscriber_id",
                  date_col: str = "session_date") -> DataFrame:
    """Latest session date and row count per key over all history."""
    return (sessions.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max(date_col).alias("last_watch_date"),
                 F.count(F.lit(1)).alias("session_rows")))
