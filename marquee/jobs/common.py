"""Shared inputs and defaults of the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import utc_day
from marquee.session import warehouse_root
from marquee.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "viewing_sessions")


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "subscriber_profiles")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "content_catalog")


def tables_root(spark: SparkSession, table_root: str | None = None,
                environment: str = "dev") -> str:
    """Folder of the published report tables of one environment."""
    root = table_root or f"{warehouse_root(spark)}/marquee"
    return f"{root.rstrip('/')}/{environment}"


class DataSpan:
    """First and last days present in the sessions, for default periods.

    ``first_utc_day``/``last_utc_day`` are UTC days of ``session_start``;
    ``last_session_date`` is the latest stored ``session_date``.  The default
    report date is the day after ``last_session_date``, as a scheduler running
    the morning after the newest data would use.
    """

    def __init__(self, sessions: DataFrame):
        row = sessions.agg(utc_day(F.min("session_start")).alias("a"),
                           utc_day(F.max("session_start")).alias("b"),
                           F.min("session_date").alias("c"),
                           F.max("session_date").alias("d")).first()
        self.first_utc_day: dt.date = row["a"]
        self.last_utc_day: dt.date = row["b"]
        self.first_session_date: dt.date = row["c"]
        self.last_session_date: dt.date = row["d"]

    @property
    def report_date(self) -> dt.date:
        return self.last_session_date + dt.timedelta(days=1)
