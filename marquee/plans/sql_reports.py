"""The monthly report as SQL text, for teams that keep their reports in SQL files.

Spark binds dates and table names as parameters, so no value is pasted into the text.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import month_starts_in, next_month_start
from marquee.operators.changes import changed_entries, list_entries
from marquee.plans import reports
from marquee.sources.tables import table_scan

# The end date is exclusive: given a month's last day, sessions of that day are left out.
MONTHLY_PREMIUM_TITLES_SQL = """
WITH cohort AS (
  SELECT subscriber_id FROM IDENTIFIER(:profiles)
  WHERE is_active AND lower(subscription_plan) = 'premium'),
watched AS (
  SELECT s.content_id, sum(s.duration_minutes) AS total_watch_time_minutes,
         count(DISTINCT s.subscriber_id) AS unique_viewers
  FROM IDENTIFIER(:sessions) AS s JOIN cohort USING (subscriber_id)
  WHERE s.session_date >= :month_start_date AND s.session_date < :month_end_date
    AND s.duration_minutes > 0
  GROUP BY s.content_id),
listed AS (
  SELECT w.* FROM watched AS w JOIN IDENTIFIER(:catalog) AS c ON c.content_id = w.content_id AND c.is_active
  ORDER BY total_watch_time_minutes DESC, content_id LIMIT 20)
SELECT :month_start_date AS month_start_date, content_id, total_watch_time_minutes, unique_viewers,
       row_number() OVER (ORDER BY total_watch_time_minutes DESC, content_id) AS rank_position
FROM listed
"""


def monthly_titles(spark: SparkSession, namespace: str, month_start_date: dt.date, month_end_date: dt.date,
                   sql: str = MONTHLY_PREMIUM_TITLES_SQL) -> DataFrame:
    """Run the report's text over the catalog tables of a namespace."""
    return spark.sql(sql, args={"month_start_date": month_start_date, "month_end_date": month_end_date,
                                "profiles": f"{namespace}.subscriber_profiles", "sessions": f"{namespace}.viewing_sessions",
                                "catalog": f"{namespace}.content_catalog"})


def monthly_sql_differences(spark: SparkSession, namespace: str) -> DataFrame:
    """Titles whose place, minutes or viewers differ between the report and its SQL text, in any month.

    The text gets each month's first and last day. Its months are separate scans, each of its own dates.
    """
    tables = [table_scan(spark, t, namespace) for t in ("subscriber_profiles", "viewing_sessions", "content_catalog")]
    keys = ["month_start_date", "content_id"]
    columns = {"total_watch_time_minutes": "minutes", "unique_viewers": "viewers"}
    entries = lambda df: list_entries(df.withColumnsRenamed(columns), keys, "rank_position", list(columns.values()))
    first, last = tables[1].agg(F.min("session_date"), F.max("session_date")).first()
    months = month_starts_in(first.replace(day=1), last) if first else []
    report = reports.top_premium_content_periods(*tables, months[0] if months else dt.date(1970, 1, 1), last or dt.date(1970, 1, 1))
    texts = [monthly_titles(spark, namespace, m, next_month_start(m) - dt.timedelta(days=1)) for m in months]
    from_sql = reduce(DataFrame.unionByName, texts) if texts else report.limit(0)
    return changed_entries(entries(report), entries(from_sql), keys, ("report", "sql")).drop("change")
