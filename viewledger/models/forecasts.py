"""Forecasts of video views and channel upload probability."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.functions.dates import utc_date
from viewledger.operators.ordered import weighted_median, with_running_totals
from viewledger.operators.partitions import repartition_by_key
from viewledger.sources.scratch import keep

# Pseudo-count for shrinking each class's factor towards the overall factor, and the overall factor towards the prior.
PRIOR_EXAMPLES = 5
# Prior factor for a lifetime average view rate, which is inflated by the launch. The prior for a recent rate is 1.
LIFETIME_RATE_FACTOR = 1 / 3

# Exponential decay time constant: an upload's weight falls to 1/e after this many days.
UPLOAD_DECAY_DAYS = 60
# Gamma prior on a channel's upload rate, equivalent to observing PRIOR_UPLOADS uploads in PRIOR_DAYS days.
PRIOR_UPLOADS = 0.25
PRIOR_DAYS = 30

_VIDEO_CLASS_COLUMNS = ["has_recent_pace", "age_class"]
# Histogram bin width for ratios on the asinh scale, which preserves three digits of precision at any magnitude.
_RATIO_STEP = 0.001


def forecast_views(
    facts: DataFrame, dim_video: DataFrame, origin: date, days: int = 7
) -> DataFrame:
    """Forecast each video's views `days` after `origin` from facts up to `origin`, and include actual views if known.

    The recent view rate is extrapolated and scaled by an age-based decay factor, since new videos slow down quickly.
    The factors are estimated by backtesting the forecast on every earlier date whose outcome is known by `origin`.
    """
    horizon = timedelta(days)
    day = F.col("snapshot_date")
    publish_dates = dim_video.select(
        "video_key", utc_date("published_at").alias("published_on")
    )
    history = _with_lag_and_lead_views(
        facts.filter((day <= origin) | (day == origin + horizon)), days
    )
    examples = history.filter("base_views >= 0").filter(
        (day <= origin - horizon) | (day == origin)
    )
    examples = keep(
        _with_baseline_gain(examples.join(publish_dates, "video_key", "left"), days)
    )
    factors = keep(_estimate_decay_factors(examples.filter(day < origin)))

    def shrink(stats_col: str, prior: Column) -> Column:
        num_examples, median = (
            F.coalesce(F.col(stats_col)[field], F.lit(0))
            for field in ("examples", "median")
        )
        return (num_examples * median + PRIOR_EXAMPLES * prior) / (
            num_examples + PRIOR_EXAMPLES
        )

    factor = shrink(
        "of_class",
        shrink(
            "overall",
            F.when(F.col("has_recent_pace"), 1).otherwise(LIFETIME_RATE_FACTOR),
        ),
    )
    overall_factors = factors.filter("age_class IS NULL").select(
        "has_recent_pace", F.col("of_class").alias("overall")
    )
    # Safe to broadcast: two classes per doubling of age yield a few dozen factors at most.
    return (
        examples.filter(day == origin)
        .join(F.broadcast(factors), _VIDEO_CLASS_COLUMNS, "left")
        .join(F.broadcast(overall_factors), "has_recent_pace", "left")
        .withColumn(
            "predicted_views",
            F.greatest(F.col("base_views") + F.col("steady_gain") * factor, F.lit(0)),
        )
        .select("video_key", "base_views", "predicted_views", "actual_views")
    )


def _with_lag_and_lead_views(facts: DataFrame, days: int) -> DataFrame:
    """Return each fact's views, the video's daily view rate over the preceding `days`, and its views `days` later."""
    window = Window.partitionBy("video_key").orderBy(F.unix_date("snapshot_date"))
    views = F.col("video_views")
    earliest = F.min(F.when(views >= 0, F.struct("snapshot_date", views))).over(
        window.rangeBetween(-days, -1)
    )
    view_rate = F.expr(
        "(double(video_views) - earliest.video_views) / datediff(snapshot_date, earliest.snapshot_date)"
    )
    return (
        repartition_by_key(facts, "video_key")
        # Add both window columns in one call so that they share a sort.
        .withColumns(
            {
                "earliest": earliest,
                "actual_views": F.max(views).over(window.rangeBetween(days, days)),
            }
        ).select(
            "video_key",
            "snapshot_date",
            views.alias("base_views"),
            view_rate.alias("pace"),
            "actual_views",
        )
    )


def _with_baseline_gain(examples: DataFrame, days: int) -> DataFrame:
    """Add each video's class as of the snapshot date and its projected view gain over `days` at a constant rate."""
    age = F.when(
        F.col("published_on").isNotNull(),
        F.greatest(F.datediff("snapshot_date", "published_on"), F.lit(1)),
    )
    return examples.withColumns(
        {
            "has_recent_pace": F.col("pace").isNotNull(),
            "age_class": F.coalesce(F.floor(2 * F.log2(age)), F.lit(-1)),
            "steady_gain": days
            * F.greatest(F.coalesce("pace", F.col("base_views") / age), F.lit(0)),
        }
    ).drop("pace", "published_on")


def _estimate_decay_factors(examples: DataFrame) -> DataFrame:
    """Return the example count and median actual-to-baseline gain ratio per class. Null `age_class` covers all ages."""
    bin_id = F.expr(
        f"bigint(round(asinh((double(actual_views) - base_views) / steady_gain) / {_RATIO_STEP})) AS step"
    )
    histogram = (
        examples.filter("steady_gain > 0 AND actual_views >= 0")
        .select(
            "has_recent_pace",
            F.explode(F.array("age_class", F.lit(None))).alias("age_class"),
            bin_id,
        )
        .groupBy(*_VIDEO_CLASS_COLUMNS, "step")
        .count()
    )
    median = F.sinh(weighted_median("step", "count") * _RATIO_STEP)
    return (
        with_running_totals(histogram, _VIDEO_CLASS_COLUMNS, "step", ["count"])
        .groupBy(_VIDEO_CLASS_COLUMNS)
        .agg(
            F.struct(F.sum("count").alias("examples"), median.alias("median")).alias(
                "of_class"
            )
        )
    )


def forecast_uploads(
    dim_video: DataFrame, cutoff: datetime, days: int = 14
) -> DataFrame:
    """Return each channel's probability of publishing in the `days` starting at `cutoff`, and the actual outcome.

    Uploads are modelled as a Poisson process with a gamma prior on the rate. Past uploads and exposure time both decay
    exponentially, so the probability drops for inactive channels.
    """
    published_at = F.col("published_at")
    days_ago = (F.unix_seconds(F.lit(cutoff)) - F.unix_seconds(published_at)) / 86_400
    weight = F.when(published_at < cutoff, F.exp(-days_ago / UPLOAD_DECAY_DAYS))
    effective_uploads = PRIOR_UPLOADS + F.sum(weight)
    exposure_days = PRIOR_DAYS + UPLOAD_DECAY_DAYS * (1 - F.min(weight))
    no_upload_probability = F.pow(1 + days / exposure_days, -effective_uploads)
    return (
        dim_video.groupBy("channel_key")
        .agg(
            F.count(weight).alias("past_videos"),
            F.round(1 - no_upload_probability, 9).alias("probability"),
            F.bool_or(
                (published_at >= cutoff) & (published_at < cutoff + timedelta(days))
            ).alias("did_publish"),
        )
        .filter("past_videos > 0")
    )
