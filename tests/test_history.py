import datetime as dt
import random

from pyspark.sql import functions as F

from marquee.operators.history import index_at, version_lifetimes
from marquee.plans.churn_risk import churn_risk

at = lambda hours: dt.datetime(2025, 1, 1) + dt.timedelta(hours=hours)


def plain_index(saves, deletions, hour):
    """What is in force after replaying everything up to the hour."""
    events = sorted([(h, 1, v, name, n) for v, name, n, h in saves] + [(h, 0, 0, name, 0) for name, h in deletions])
    held = {}
    for h, kind, version, name, n in events:
        if h <= hour:
            held.pop(name, None)
            if kind:
                held[name] = (version, n)
    return {name: v for name, v in held.items() if v[1]}


def test_replay_of_saves_and_deletions(spark):
    rng = random.Random(4)
    saves = [(i, rng.choice("abcdef"), rng.choice([0, 1, 450, 451]), rng.randrange(90)) for i in range(60)]
    deletions = [(rng.choice("abcdefz"), rng.randrange(90)) for _ in range(25)]
    asked = [(i, rng.randrange(-2, 95), rng.choice(["a", "b", "z", None])) for i in range(80)]
    files = spark.createDataFrame([(v, n, " x" * w, at(h)) for v, n, w, h in saves],
                                  "file_version_id bigint, filename string, content string, saved_at timestamp")
    gone = spark.createDataFrame([(n, at(h)) for n, h in deletions], "filename string, deleted_at timestamp")
    moments = spark.createDataFrame([(i, at(h), n) for i, h, n in asked], "reply_id bigint, replied_at timestamp, name string")
    got = {r.reply_id: r for r in index_at(moments, version_lifetimes(files, gone), "replied_at", "name").collect()}
    end = plain_index(saves, deletions, 1000)
    for i, hour, name in asked:
        held = plain_index(saves, deletions, hour)
        version = held.get(name, (None,))[0]
        assert (got[i].indexed_files, got[i].indexed_chunks) == (len(held), sum(-(-n // 450) for _, n in held.values()))
        assert got[i].file_version_id == version
        assert got[i].still_indexed == (None if version is None else end.get(name, (None,))[0] == version)


def test_churn_risk_uses_nothing_from_after_the_cutoff(spark, sf001):
    cutoff = dt.date(2025, 4, 30)
    p, s = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("subscriber_profiles", "viewing_sessions"))
    scores = lambda p, s: {r.subscriber_id: round(r.churn_risk, 9) for r in churn_risk(p, s, cutoff).collect()}
    first = scores(p, s)
    assert len(first) > 500 and all(0 <= x <= 1 for x in first.values())
    later = F.col("churn_date") > F.lit(cutoff)
    blind = p.withColumn("churn_date", F.when(~later, F.col("churn_date"))).withColumn("is_active", F.lit(None).cast("boolean"))
    assert scores(blind, s.filter(F.col("ingested_at") < "2025-05-01")) == first
    kept = churn_risk(p.filter("churn_date is null"), s, cutoff)
    assert kept.agg(F.max("churn_risk")).first()[0] == 0


def test_recent_subscribers_are_at_higher_risk_when_they_were_before(spark, sf001):
    p, s = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("subscriber_profiles", "viewing_sessions"))
    since = F.when(F.col("signup_date") > "2025-03-31", "new").otherwise("old")
    risks = churn_risk(p, s, dt.date(2025, 4, 30)).join(p.groupBy("subscriber_id").agg(F.min("signup_date").alias("signup_date")),
                                                        "subscriber_id")
    mean = {r[0]: r[1] for r in risks.groupBy(since).agg(F.avg("churn_risk")).collect()}
    assert mean["new"] > 2 * mean["old"]
