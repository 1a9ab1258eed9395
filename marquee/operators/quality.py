"""Data-quality checks over report outputs and their inputs.

Checks are declared as rows (``check_specs``) or built in code, and evaluated
with as few passes as possible: every scalar rule of a report becomes one
expression of a single aggregate, and each uniqueness rule is one grouped
count.  Results are rows of ``(check_id, check_name, check_type, severity,
observed, passed, blocking)``; a blocking result is a failed rule of severity
``fail``.  All counts use ``count_if`` so an empty input gives 0, not NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Rule types that are evaluated on a report's output rows.
OUTPUT_CHECK_TYPES = ("exact_count", "min_rows", "null_check", "range_check", "unique_check")

RESULT_COLUMNS = ["check_id", "check_name", "check_type", "severity", "observed", "passed",
                  "blocking"]


@dataclass(frozen=True)
class CheckSpec:
    """One declared rule; bounds are NULL (None) when unused."""
    check_id: int
    check_name: str
    check_type: str
    severity: str
    column_name: str | None = None
    expected: int | None = None
    min_value: int | None = None
    max_value: int | None = None

    @classmethod
    def from_row(cls, row: Row) -> "CheckSpec":
        return cls(row["check_id"], row["check_name"], row["check_type"], row["severity"],
                   row["column_name"], row["expected"], row["min_value"], row["max_value"])


def load_check_specs(check_specs: DataFrame, report: str,
                     types: Sequence[str] = OUTPUT_CHECK_TYPES) -> list[CheckSpec]:
    """The declared rules of one report (a small configuration table)."""
    rows = (check_specs.filter((F.col("report") == report) & F.col("check_type").isin(*types))
            .orderBy("check_id").collect())
    return [CheckSpec.from_row(r) for r in rows]


def _scalar_observation(spec: CheckSpec) -> Column:
    if spec.check_type in ("exact_count", "min_rows"):
        return F.count(F.lit(1))
    col = F.col(spec.column_name)
    if spec.check_type == "null_check":
        return F.count_if(col.isNull())
    if spec.check_type == "range_check":
        out = F.lit(False)
        if spec.min_value is not None:
            out = out | (col < F.lit(spec.min_value))
        if spec.max_value is not None:
            out = out | (col > F.lit(spec.max_value))
        return F.count_if(col.isNotNull() & out)
    raise ValueError(f"not a scalar rule: {spec.check_type}")


def _passed(spec: CheckSpec, observed: Column) -> Column:
    if spec.check_type == "exact_count":
        return observed == F.lit(spec.expected)
    if spec.check_type == "min_rows":
        return observed >= F.lit(spec.expected)
    return observed == F.lit(0)


def _result(spec: CheckSpec, observed: Column) -> Column:
    passed = F.coalesce(_passed(spec, observed), F.lit(False))
    return F.struct(F.lit(spec.check_id).cast("bigint").alias("check_id"),
                    F.lit(spec.check_name).alias("check_name"),
                    F.lit(spec.check_type).alias("check_type"),
                    F.lit(spec.severity).alias("severity"),
                    observed.cast("bigint").alias("observed"),
                    passed.alias("passed"),
                    ((F.lit(spec.severity) == "fail") & ~passed).alias("blocking"))


def evaluate_checks(df: DataFrame, specs: Sequence[CheckSpec],
                    group_by: Sequence[str] = (), groups: DataFrame | None = None) -> DataFrame:
    """Evaluate rules on ``df``, optionally per group (for example per period).

    ``groups`` lists the groups to report when grouping; a group without rows
    then still gets results (row counts 0).  Without grouping one set of rows
    is returned even for an empty input.
    """
    by = list(group_by)
    scalar = [s for s in specs if s.check_type != "unique_check"]
    unique = [s for s in specs if s.check_type == "unique_check"]
    parts: list[DataFrame] = []
    if scalar:
        aggs = [_scalar_observation(s).alias(f"_o{i}") for i, s in enumerate(scalar)]
        observed = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
        if by and groups is not None:
            observed = groups.select(*by).join(observed, by, "left")
        rows = observed.select(*by, F.inline(F.array(*[
            _result(s, F.coalesce(F.col(f"_o{i}"), F.lit(0))) for i, s in enumerate(scalar)])))
        parts.append(rows)
    for spec in unique:
        repeated = (df.groupBy(*by, spec.column_name).count().filter(F.col("count") >= 2)
                    .groupBy(*by).agg(F.count(F.lit(1)).alias("_o")))
        if by:
            base = groups.select(*by) if groups is not None else df.select(*by).distinct()
            repeated = base.join(repeated, by, "left")
        else:
            repeated = _one_row(df, repeated)
        parts.append(repeated.select(*by, F.inline(F.array(
            _result(spec, F.coalesce(F.col("_o"), F.lit(0)))))))
    if not parts:
        raise ValueError("no rules to evaluate")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*by, *RESULT_COLUMNS)


def _one_row(df: DataFrame, maybe_empty: DataFrame) -> DataFrame:
    """Turn a zero-or-one-row aggregate into exactly one row (NULL when empty)."""
    return maybe_empty.agg(F.max("_o").alias("_o"))


# ---------------------------------------------------------------- built-in rules

def row_count_verdict(count: Column, fail_below: int | None, warn_below: int | None,
                      exact: int | None = None) -> Column:
    """'fail' / 'warn' / 'pass' for a row count under the report thresholds."""
    verdict = F.lit("pass")
    if warn_below is not None:
        verdict = F.when(count < warn_below, F.lit("warn")).otherwise(verdict)
    if fail_below is not None:
        verdict = F.when(count < fail_below, F.lit("fail")).otherwise(verdict)
    if exact is not None:
        verdict = F.when(count != exact, F.lit("fail")).otherwise(verdict)
    return verdict


def null_profile(df: DataFrame, columns: Sequence[str] | None = None,
                 total_name: str = "total_rows") -> DataFrame:
    """Row count and per-column NULL counts in one pass."""
    columns = list(columns or df.columns)
    return df.agg(F.count(F.lit(1)).alias(total_name),
                  *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns])


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values held by two or more rows, with row and distinct-version counts.

    Versions are compared as whole rows with NULLs equal (grouping treats
    NULLs as one value).  Both steps are grouped aggregates with map-side
    combining, so a key with many rows never reaches one task as raw rows.
    """
    cols = df.columns
    versions = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy(key)
            .agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_versions"))
            .filter(F.col("row_count") >= 2))

