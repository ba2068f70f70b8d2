"""Score account holders by the chance that they will read about a topic.

A logistic regression learns from the past: what visitors read before an earlier moment
is set against whether they then read about the topic, up to the cutoff.  The fitted
model is applied to everything that happened before the cutoff, so later events cannot
change a score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.plans.clickstream import distinct_events
from martkit.session import checkpoint_root

TOPIC = "Sport"
CUTOFF = dt.datetime(2024, 3, 11, tzinfo=dt.timezone.utc)
# How long visitors are watched after the moment from which the model learns.
OUTCOME_DAYS = 21
FEATURES = ("on_topic", "on_topic_lately")


def topic_scores(
    accounts: DataFrame, events: DataFrame, topic: str = TOPIC, cutoff: dt.datetime = CUTOFF
) -> DataFrame:
    """``user_id, score, read_after`` of every account holder with an event before ``cutoff``.

    ``read_after`` tells whether they read about ``topic`` from then on.  Where the past
    holds no example of both outcomes, the score is the smoothed share of readers in it.
    """
    checkpoint_root(events.sparkSession)
    end = int(cutoff.timestamp())
    learned_at = end - OUTCOME_DAYS * 86_400
    about, time = F.coalesce(F.col("topic") == topic, F.lit(False)), F.col("epoch_s")

    first = events.filter(time < end).agg(F.min("epoch_s")).first()[0] or 0

    def features(until: int) -> list:
        """Events before ``until``, in 30 days of the feed's history by then."""
        share = 30 * 86_400 / max(until - first, 86_400)
        recent = time >= until - 86_400 * OUTCOME_DAYS
        counts = {
            "on_topic": F.count_if(about & (time < until)),
            "on_topic_lately": F.count_if(about & recent & (time < until)),
        }
        return [F.log1p(share * count).alias(f"{name}_{until}") for name, count in counts.items()]

    owners = accounts.select("user_id").distinct()
    visitors = (
        distinct_events(events, "user_id", "epoch_s", "topic")
        .groupBy("user_id")
        .agg(
            F.min("epoch_s").alias("first"),
            F.max(about & (time >= end)).alias("read_after"),
            F.max(about & (time >= learned_at) & (time < end)).cast("double").alias("label"),
            *features(learned_at),
            *features(end),
        )
        .filter(F.col("first") < end)
        .join(owners, "user_id", "left_semi")
        .checkpoint()
    )

    def assembled(rows: DataFrame, until: int) -> DataFrame:
        columns = [f"{name}_{until}" for name in FEATURES]
        return VectorAssembler(inputCols=columns, outputCol="features").transform(rows)

    past = visitors.filter(F.col("first") < learned_at)
    known, readers = past.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < readers < known:
        model = LogisticRegression(regParam=1e-4).fit(assembled(past, learned_at))
        scored = model.transform(assembled(visitors, end))
        score = F.get(vector_to_array("probability"), 1)
    else:
        scored, score = visitors, F.lit((readers + 1) / (known + 2))
    return scored.select("user_id", score.alias("score"), "read_after")
