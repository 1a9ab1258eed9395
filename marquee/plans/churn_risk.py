"""Risk of churning soon, learned from who churned after earlier days."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import utc_instant

WINDOW = 30                   # days over which viewing is summed
EARLIER = 30                  # days between the snapshots that the model learns from
FEATURES = ["tenure", "tenure_squared", "idle", "active_days"]


def subscribers_at(profiles: DataFrame, sessions: DataFrame, day: dt.date) -> DataFrame:
    """Features of everyone who is subscribed at the end of ``day``, from what had arrived by then (UTC)."""
    people = (profiles.groupBy("subscriber_id").agg(F.min("signup_date").alias("signup"), F.min("churn_date").alias("churn"))
              .filter((F.col("signup") <= F.lit(day)) & (F.col("churn").isNull() | (F.col("churn") > F.lit(day)))))
    known = sessions.filter((F.col("ingested_at") < utc_instant(day + dt.timedelta(days=1))) & (F.col("session_date") <= F.lit(day))
                            & (F.col("duration_minutes") > 0))
    age = F.datediff(F.lit(day), "session_date")
    watched = known.groupBy("subscriber_id").agg(
        F.min(age).alias("last"), F.countDistinct(F.when(age < WINDOW, F.col("session_date"))).alias("days"))
    tenure = F.log1p(F.datediff(F.lit(day), "signup"))
    return (people.join(watched, "subscriber_id", "left").withColumn("tenure", tenure).withColumn("tenure_squared", tenure * tenure)
            .withColumn("idle", F.log1p(F.least(F.coalesce("last", F.lit(WINDOW)), F.lit(WINDOW))))
            .withColumn("active_days", F.log1p(F.coalesce("days", F.lit(0))))
            .select("subscriber_id", "churn", *FEATURES))


def churn_risk(profiles: DataFrame, sessions: DataFrame, cutoff: dt.date, horizon_days: int = 60,
               snapshots: int = 2) -> DataFrame:
    """``(subscriber_id, churn_risk)`` of everyone subscribed at the end of ``cutoff``.

    The model is fitted on earlier days whose horizon had passed by the cutoff, so nothing that
    became known later has a part in it. Without any churn in these days the risk is their share, 0.
    """
    days = [cutoff - dt.timedelta(days=horizon_days + EARLIER * i) for i in range(snapshots)]
    churns = lambda day: (F.col("churn").isNotNull() & (F.col("churn") <= F.lit(day + dt.timedelta(days=horizon_days)))).cast("double")
    past = reduce(DataFrame.unionByName, (subscribers_at(profiles, sessions, d).withColumn("label", churns(d)) for d in days)).persist()
    now = subscribers_at(profiles, sessions, cutoff)
    share = past.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        past.unpersist()
        return now.select("subscriber_id", F.lit(share).alias("churn_risk"))
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features"),
                             LogisticRegression(regParam=0.001, maxIter=25)]).fit(past)
    past.unpersist()
    return model.transform(now).select("subscriber_id", vector_to_array("probability")[1].alias("churn_risk"))
