"""Entry points for scheduled and manual run requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.jobs.common import catalog, profiles, sessions, table
from marquee.plans import runs
from marquee.session import warehouse_root


def validate_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every run request and resolve the period its report would process."""
    return runs.validate_run_requests(table(spark, data_dir, "run_requests"))


VALIDATE_RUN_REQUESTS_SQL = r"""
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(run_date, '%Y-%m-%d') AS DATE) END AS d,
         regexp_replace(top_n, '^[\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
  FROM run_requests),
v AS (
  SELECT *, CASE WHEN regexp_full_match(t, '0*[0-9]{1,10}') AND CAST(t AS HUGEINT) BETWEEN 1 AND 2147483647
                 THEN CAST(t AS INTEGER) END AS tv,
         top_n IS NULL OR lower(t) = 'null' AS no_cap
  FROM r),
e AS (
  SELECT *, CASE
    WHEN job_name IS NULL OR job_name NOT IN ('churn_inactive','daily_top_subscribers','weekly_top_content','monthly_premium_content') THEN 'unknown_job'
    WHEN d IS NULL THEN 'bad_run_date'
    WHEN environment IS NULL OR environment NOT IN ('dev','stage','prod') THEN 'bad_environment'
    WHEN job_name = 'daily_top_subscribers' AND NOT (top_n IS NULL OR tv IS NOT NULL) THEN 'bad_top_n'
    WHEN job_name = 'weekly_top_content' AND NOT (no_cap OR tv IS NOT NULL) THEN 'bad_top_n'
  END AS error FROM v)
SELECT run_id, job_name, CASE WHEN error IS NULL THEN d END AS run_date, error IS NULL AS is_valid, error,
  CASE WHEN error IS NOT NULL THEN NULL
       WHEN job_name IN ('churn_inactive','daily_top_subscribers') THEN d
       WHEN job_name = 'weekly_top_content' THEN CAST(date_trunc('week', d) - INTERVAL 7 DAY AS DATE)
       ELSE CAST(date_trunc('month', d) - INTERVAL 1 MONTH AS DATE) END AS period_start,
  CASE WHEN error IS NOT NULL THEN NULL
       WHEN job_name IN ('churn_inactive','daily_top_subscribers') THEN CAST(d + 1 AS DATE)
       WHEN job_name = 'weekly_top_content' THEN CAST(date_trunc('week', d) AS DATE)
       ELSE CAST(date_trunc('month', d) AS DATE) END AS period_end,
  CASE WHEN error IS NOT NULL THEN NULL
       WHEN job_name = 'daily_top_subscribers' THEN COALESCE(tv, 10)
       WHEN job_name = 'weekly_top_content' THEN CASE WHEN no_cap THEN NULL ELSE tv END
       WHEN job_name = 'monthly_premium_content' THEN 20 END AS effective_top_n
FROM e
"""


def run_requested_reports(spark: SparkSession, data_dir: str,
                          table_root: str | None = None) -> DataFrame:
    """Run every valid request's report into its environment's tables; one status row each."""
    root = table_root or f"{warehouse_root(spark)}/marquee"
    out = runs.run_requested_reports(table(spark, data_dir, "run_requests"),
                                     profiles(spark, data_dir), sessions(spark, data_dir),
                                     catalog(spark, data_dir), table(spark, data_dir, "check_specs"),
                                     root)
    return out
