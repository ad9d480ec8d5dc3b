"""Forecast each event's final yes count from its early replies.

Per event (strict event number):

* the event's reply window opens at its first reply;
* *early* features describe the replies as they stood ``early_days`` after that
  opening: yes, no and all replies, and guests brought by yes replies.  Later
  changes of mind are unknown at that time and do not count;
* the target is the final yes count over the current state of all replies.

Events whose window opened at least ``observed_days`` before the newest reply
in the data are *past* events: their final count is taken as known.  A linear
regression (Spark ML, trained on the cluster) is fitted on past events in the
training split (a hash of the event number) and evaluated on the held-out
past events.  Every event older than ``early_days`` gets a prediction; younger ones
are marked, since their early replies are not complete.  All feature work is
per-event aggregation with partial aggregation, so the hot event costs nothing extra.
"""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.events import strict_int
from recordflow.operators.lookup_join import attach_lookup, materialise
from recordflow.plans.replies import latest_reply_state

FEATURES = ("early_yes", "early_no", "early_replies", "early_guests")
_DAY_MICROS = 86_400 * 1_000_000


def event_features(rsvps: DataFrame, early_days: int = 7) -> DataFrame:
    """Per strict event: window opening, early counts and final yes count."""
    replies = rsvps.withColumn("_event", strict_int("event_id")).where(F.col("_event").isNotNull())
    opened = materialise(replies.groupBy("_event").agg(F.min("mtime").alias("opened")))
    early = attach_lookup(replies, opened, "_event", materialised=True).where(
        F.unix_micros("mtime") < F.unix_micros("opened") + F.lit(early_days * _DAY_MICROS)
    )
    yes = F.col("response") == "yes"
    per_event = lambda rows, *counts: (
        latest_reply_state(rows.select(rsvps.columns)).groupBy(strict_int("event_id").alias("_event")).agg(*counts)
    )
    counts = per_event(
        early,
        F.count(F.when(yes, 1)).cast("double").alias("early_yes"),
        F.count(F.when(F.col("response") == "no", 1)).cast("double").alias("early_no"),
        F.count(F.lit(1)).cast("double").alias("early_replies"),
        F.sum(F.when(yes, F.coalesce(F.col("guests"), F.lit(0))).otherwise(0)).cast("double").alias("early_guests"),
    )
    final = per_event(replies, F.count(F.when(yes, 1)).alias("final_yes"))
    features = opened.join(counts, "_event", "left").join(final, "_event", "left")
    return features.na.fill(0).withColumnRenamed("_event", "event_id")


def forecast_event_attendance(
    rsvps: DataFrame, *, early_days: int = 7, observed_days: int = 60, holdout_share: float = 0.25
) -> tuple[DataFrame, dict]:
    """Return ``(forecasts, metrics)``.

    ``forecasts``: ``event_id, opened, early_yes, early_no, early_replies,
    early_guests, final_yes (NULL for events not yet past), predicted_yes (NULL for
    young events), role`` where role is 'train', 'holdout', 'open' or 'young'.  ``metrics``: held-out RMSE of the model
    and of the naive forecast "final = early yes", and the sizes of the splits.
    """
    feats = event_features(rsvps, early_days)
    newest = rsvps.agg(F.max(F.unix_micros("mtime"))).first()[0] or 0
    open_for = lambda days: F.unix_micros("opened") <= F.lit(newest - days * _DAY_MICROS)
    bucket = F.pmod(F.xxhash64("event_id"), F.lit(1000)) < F.lit(int(holdout_share * 1000))
    role = F.when(~open_for(early_days), "young").when(~open_for(observed_days), "open").when(bucket, "holdout").otherwise("train")
    feats = materialise(feats.withColumn("role", role))

    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    data = assembler.transform(feats).withColumn("label", F.col("final_yes").cast("double"))
    past = data.where(F.col("role") == "train")
    if past.isEmpty():
        # without past events the early answers are all that is known
        predicted = data.withColumn("prediction", F.col("early_yes"))
    else:
        predicted = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0).fit(past).transform(data)
    scored = predicted.withColumn(
        "predicted_yes", F.greatest(F.col("prediction"), F.col("early_yes"))
    )
    holdout = scored.where(F.col("role") == "holdout")
    evaluator = RegressionEvaluator(labelCol="label", predictionCol="predicted_yes", metricName="rmse")
    naive = RegressionEvaluator(labelCol="label", predictionCol="early_yes", metricName="rmse")
    sizes = {r["role"]: r["n"] for r in scored.groupBy("role").agg(F.count(F.lit(1)).alias("n")).collect()}
    metrics = {
        "holdout_rmse": evaluator.evaluate(holdout) if sizes.get("holdout") else None,
        "naive_rmse": naive.evaluate(holdout) if sizes.get("holdout") else None,
        **{f"{k}_events": v for k, v in sizes.items()},
    }
    out = scored.select(
        "event_id", "opened", *FEATURES,
        F.when(F.col("role").isin("train", "holdout"), F.col("final_yes")).alias("final_yes"),
        F.when(F.col("role") != "young", F.col("predicted_yes")).alias("predicted_yes"),
        "role",
    )
    return out, metrics
