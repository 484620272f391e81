"""Video engagement models. Effects are estimated within each channel so that large channels don't bias the fit."""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.buckets import DURATION_BUCKETS
from viewledger.functions.dates import utc_date, utc_hour
from viewledger.marts.star import StarDay
from viewledger.operators.lookup import lookup_join
from viewledger.operators.regression import (
    NormalEquations,
    build_within_group_equations,
)
from viewledger.session import create_small_dataframe

# Below this view count, a video's engagement rate is mostly noise.
MIN_VIEWS = 100

# Added to the rate before the log transform so that videos with no interactions can be used for training.
RATE_OFFSET = 0.001
# Regularisation strengths, as pseudo-counts of average videos, for channel effects and for duration and timing effects.
CHANNEL_SHRINKAGE = 1
FEATURE_SHRINKAGE = 20


def estimate_duration_effects(snapshot: StarDay) -> DataFrame:
    """Estimate each duration bucket's engagement multiplier relative to the shortest observed bucket.

    The multiplier is null if a bucket isn't connected to the shortest, directly or transitively, by shared channels.
    """
    videos = _videos_with_engagement_rate(snapshot)
    target = F.log((F.col("interactions") + 1) / F.col("video_views"))
    equations = build_within_group_equations(
        videos, "channel_key", _duration_indicators(), target
    )
    observed_buckets = np.flatnonzero(equations.feature_sums)
    multipliers = (
        _compute_multipliers(equations, base=observed_buckets[0])
        if len(observed_buckets)
        else {}
    )
    rows = [
        (DURATION_BUCKETS.labels[i], int(equations.feature_sums[i]), multipliers.get(i))
        for i in observed_buckets
    ]
    return create_small_dataframe(
        videos.sparkSession,
        rows,
        "duration_bucket string, videos bigint, multiplier double",
    )


def _compute_multipliers(equations: NormalEquations, base: int) -> dict[int, float]:
    num_buckets = len(equations.vector)
    # The entry for two buckets is negative if and only if some channel has videos in both.
    adjacency = (equations.matrix < 0) | np.eye(num_buckets, dtype=bool)
    connected = [
        i
        for i in np.flatnonzero(np.linalg.matrix_power(adjacency, num_buckets)[base])
        if i != base
    ]
    effects = np.linalg.solve(
        equations.matrix[np.ix_(connected, connected)], equations.vector[connected]
    )
    return {base: 1.0, **dict(zip(connected, np.exp(effects), strict=True))}


def predict_engagement(snapshot: StarDay, cutoff: datetime) -> DataFrame:
    """Train on videos published before `cutoff` and return actual and predicted engagement rates from `cutoff` on.

    The log rate is modelled as a per-channel intercept plus duration, time-of-day and weekend effects.
    """
    videos = _videos_with_engagement_rate(snapshot)
    train = videos.filter(F.col("published_at") < cutoff)
    test = videos.filter(F.col("published_at") >= cutoff)
    rate = F.col("interactions") / F.col("video_views")
    target = F.log(rate + RATE_OFFSET)

    baseline = _predict_baseline(train, target)
    effects = train.groupBy("channel_key").agg(
        (F.sum(target - baseline) / (F.count("*") + CHANNEL_SHRINKAGE)).alias(
            "channel_effect"
        )
    )
    predicted_rate = F.greatest(
        F.exp(baseline + F.coalesce("channel_effect", F.lit(0))) - RATE_OFFSET, F.lit(0)
    )
    return lookup_join(
        test,
        effects,
        "channel_key",
        "left",
        spread_by=["video_key"],
        counted_in=snapshot.facts,
    ).select(
        "video_key",
        "channel_key",
        rate.alias("actual_rate"),
        F.round(predicted_rate, 9).alias("predicted_rate"),
    )


def _predict_baseline(videos: DataFrame, target: Column) -> Column:
    """Fit a ridge regression of `target` on duration and timing, and return its prediction for an average channel."""
    quarter_of_day = F.floor(utc_hour("published_at") / 6)
    features = [
        *_duration_indicators()[1:],
        *(quarter_of_day == quarter for quarter in (1, 2, 3)),
        F.weekday(utc_date("published_at")) >= 5,
    ]
    equations = build_within_group_equations(videos, "channel_key", features, target)
    if not equations.rows:
        return F.log(F.lit(RATE_OFFSET))
    slopes = np.linalg.solve(
        equations.matrix + FEATURE_SHRINKAGE * np.eye(len(features)), equations.vector
    )
    intercept = (
        equations.target_sum - equations.feature_sums @ slopes
    ) / equations.rows
    effects = (
        slope * feature.cast("int")
        for slope, feature in zip(slopes.tolist(), features, strict=True)
    )
    return sum(effects, F.lit(float(intercept)))


def _duration_indicators() -> list[Column]:
    return [F.col("duration_bucket") == label for label in DURATION_BUCKETS.labels]


def _videos_with_engagement_rate(snapshot: StarDay) -> DataFrame:
    interactions = F.col("video_likes").cast("double") + F.col("video_comments")
    return snapshot.video_facts.filter(
        f"video_views >= {MIN_VIEWS} AND video_likes >= 0 AND video_comments >= 0"
    ).select(
        "*", DURATION_BUCKETS.of("duration_seconds"), interactions.alias("interactions")
    )
