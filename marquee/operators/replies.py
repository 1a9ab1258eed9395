"""Structured records from the assistant's raw replies.

Three agents reply to each plain-English request: an analyst (a pipeline
spec), a builder (the files it created) and a reviewer (``qa``: critical
findings, warnings and suggestions).  :func:`extract_replies` finds the JSON
object of every reply; the other functions read typed members from the parsed
ones.  Agent names are compared case-insensitively, and exact repeats of a
reply (equal ``reply_id``) collapse wherever one row per reply is wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.json import (as_variant, element_string, extract_json, member_array,
                                    member_string, member_string_array)

SEVERITIES = (("critical", "critical"), ("warnings", "warning"), ("suggestions", "suggestion"))


def extract_replies(replies: DataFrame) -> DataFrame:
    """Every reply row with status, json_text, pipeline_name and the parsed object ``_v``."""
    out = replies.withColumn("_x", extract_json("reply_text"))
    out = out.select("*", F.col("_x.status").alias("status"),
                     F.col("_x.json_text").alias("json_text"),
                     as_variant(F.col("_x.canonical")).alias("_v")).drop("_x")
    return out.withColumn("pipeline_name", member_string(F.col("_v"), "pipeline_name"))


def extraction_view(extracted: DataFrame) -> DataFrame:
    return extracted.select("reply_id", "request_id", "agent", "status", "json_text",
                            "pipeline_name")


def parsed_of(extracted: DataFrame, agent: str) -> DataFrame:
    """Parsed replies of one agent, one row per reply id."""
    return (extracted.filter((F.lower("agent") == agent) & (F.col("status") == "parsed"))
            .dropDuplicates(["reply_id"]))


def _count_of(v, name: str):
    return F.coalesce(F.size(member_array(v, name)), F.lit(0)).cast("int")


def review_verdicts(extracted: DataFrame) -> DataFrame:
    """Fail when a review lists any critical finding; compare with its claimed status."""
    r = parsed_of(extracted, "qa")
    v = F.col("_v")
    out = r.select("reply_id", "request_id", "pipeline_name",
                   _count_of(v, "critical").alias("critical_count"),
                   _count_of(v, "warnings").alias("warning_count"),
                   _count_of(v, "suggestions").alias("suggestion_count"),
                   member_string(v, "overall_status").alias("claimed_status"))
    out = out.withColumn("verdict", F.when(F.col("critical_count") > 0, "fail").otherwise("pass"))
    return out.select("reply_id", "request_id", "pipeline_name", "critical_count",
                      "warning_count", "suggestion_count", "verdict", "claimed_status",
                      (F.col("claimed_status") == F.col("verdict")).alias("status_agrees"))


def review_findings(extracted: DataFrame) -> DataFrame:
    """One row per element of each review's critical, warnings and suggestions arrays."""
    r = parsed_of(extracted, "qa")
    v = F.col("_v")
    per_severity = F.array(*[F.struct(F.lit(label).alias("severity"),
                                      member_array(v, member).alias("items"))
                             for member, label in SEVERITIES])
    groups = r.select("reply_id", "pipeline_name", F.explode(per_severity).alias("_g"))
    items = groups.select("reply_id", "pipeline_name", F.col("_g.severity").alias("severity"),
                          F.posexplode(F.col("_g.items")).alias("position", "_e"))
    e = F.col("_e")
    return items.select("reply_id", "pipeline_name", "severity",
                        F.col("position").cast("int").alias("position"),
                        element_string(e, "file").alias("file"),
                        element_string(e, "issue").alias("issue"),
                        element_string(e, "suggestion").alias("suggestion"))


SPEC_STRINGS = ("pipeline_name", "output_table", "schedule", "logic", "language",
                "existing_file", "explanation")


def analyst_specs(extracted: DataFrame) -> DataFrame:
    """Typed pipeline specs of parsed analyst replies."""
    r = parsed_of(extracted, "analyst")
    v = F.col("_v")
    return r.select("reply_id", "request_id",
                    member_string(v, "type").alias("spec_type"),
                    member_string(v, "pipeline_name").alias("pipeline_name"),
                    member_string_array(v, "input_tables").alias("input_tables"),
                    *[member_string(v, m).alias(m) for m in SPEC_STRINGS[1:6]],
                    member_string_array(v, "assumptions").alias("assumptions"),
                    member_string(v, "explanation").alias("explanation"))


def build_results(extracted: DataFrame) -> DataFrame:
    """Typed build results of parsed builder replies."""
    r = parsed_of(extracted, "builder")
    v = F.col("_v")
    files = member_string_array(v, "files_created")
    return r.select("reply_id", "request_id", "attempt",
                    member_string(v, "status").alias("build_status"),
                    member_string(v, "pipeline_name").alias("pipeline_name"),
                    files.alias("files_created"),
                    F.coalesce(F.size(files), F.lit(0)).cast("int").alias("file_count"),
                    member_string(v, "summary").alias("summary"),
                    member_string(v, "error").alias("error"))


def reply_status_summary(extracted: DataFrame) -> DataFrame:
    """Rows and distinct replies per (lower-cased agent, status), with each status's share."""
    keyed = extracted.withColumn("agent_key", F.lower("agent"))
    per = keyed.groupBy("agent_key", "status").agg(
        F.count(F.lit(1)).alias("reply_rows"), F.countDistinct("reply_id").alias("distinct_replies"))
    totals = keyed.groupBy("agent_key").agg(F.countDistinct("reply_id").alias("_all"))
    return (per.join(totals, per["agent_key"].eqNullSafe(totals["agent_key"]))
            .select(per["agent_key"], "status", "reply_rows", "distinct_replies",
                    (F.col("distinct_replies") / F.col("_all")).cast("double").alias("share")))


def request_outcomes(requests: DataFrame, extracted: DataFrame) -> DataFrame:
    """Per request: replies drawn, unparsed ones, spec type, last build and final verdict."""
    one = extracted.dropDuplicates(["reply_id"]).withColumn("_agent", F.lower("agent"))
    v = F.col("_v")
    verdict = F.when(_count_of(v, "critical") > 0, "fail").otherwise("pass")
    order = F.struct("attempt", "replied_at", "reply_id")

    def latest(agent: str, value):
        pick = F.when((F.col("_agent") == agent) & (F.col("status") == "parsed"), order)
        return F.max_by(F.struct(value.alias("x")), pick)["x"]

    per = (one.filter(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("reply_count"),
        F.count_if(F.col("status") != "parsed").alias("unparsed_count"),
        latest("analyst", member_string(v, "type")).alias("spec_type"),
        F.max(F.when(F.col("_agent") == "builder", F.col("attempt"))).alias("last_attempt"),
        latest("builder", member_string(v, "status")).alias("final_build_status"),
        latest("qa", verdict).alias("final_verdict")))
    out = requests.select("request_id", "requested_at").join(per, "request_id", "left")
    return out.select("request_id", "requested_at",
                      F.coalesce("reply_count", F.lit(0)).cast("bigint").alias("reply_count"),
                      F.coalesce("unparsed_count", F.lit(0)).cast("bigint").alias("unparsed_count"),
                      "spec_type", F.col("last_attempt").cast("int").alias("last_attempt"),
                      "final_build_status", "final_verdict")


def unsaved_build_files(extracted: DataFrame, files: DataFrame) -> DataFrame:
    """Files that successful builds claim but no saved file version carries."""
    b = build_results(extracted).filter(F.col("build_status") == "success")
    claimed = (b.select("reply_id", "request_id", "pipeline_name",
                        F.explode(F.array_distinct("files_created")).alias("file_name")))
    saved = files.select(F.col("filename").alias("file_name")).distinct()
    return (claimed.join(saved, "file_name", "left_anti")
            .select("reply_id", "request_id", "pipeline_name", "file_name",
                    F.lit(0).cast("bigint").alias("saved_versions")))


def fix_round_progress(extracted: DataFrame) -> DataFrame:
    """Per request and reviewed attempt, which files with critical findings were fixed, stay open or are new.

    Files are compared with those of the request's previous reviewed attempt. Of several reviews of
    one attempt the newest counts. Reviews without a request are left out.
    """
    v = F.col("_v")
    critical = member_array(v, "critical")
    files = F.array_distinct(F.filter(F.transform(critical, lambda e: element_string(e, "file")), lambda f: f.isNotNull()))
    reviews = parsed_of(extracted, "qa").filter(F.col("request_id").isNotNull()).select(
        "request_id", "attempt", "replied_at", "reply_id", _count_of(v, "critical").alias("critical_count"),
        F.coalesce(files, F.array().cast("array<string>")).alias("files"))
    newest = F.max_by(F.struct("reply_id", "critical_count", "files"), F.struct("replied_at", "reply_id")).alias("r")
    rounds = reviews.groupBy("request_id", "attempt").agg(newest).select("request_id", "attempt", "r.*")
    before = F.coalesce(F.lag("files").over(Window.partitionBy("request_id").orderBy("attempt")), F.array().cast("array<string>"))
    size = lambda files: F.size(files).cast("int")
    return rounds.withColumn("before", before).select(
        "request_id", "attempt", "reply_id", "critical_count",
        F.when(F.col("critical_count") > 0, "fail").otherwise("pass").alias("verdict"),
        size(F.array_except("before", "files")).alias("fixed_files"), size(F.array_intersect("before", "files")).alias("open_files"),
        size(F.array_except("files", "before")).alias("new_files"))
