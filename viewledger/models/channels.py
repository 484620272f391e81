"""Channel comparison models: clustering, similarity search and audience regression."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.marts.star import StarDay
from viewledger.operators.kmeans import with_clusters
from viewledger.operators.neighbours import nearest_neighbours
from viewledger.sources.scratch import ScratchSpace

FEATURES = {
    "z_subscribers": "ln(subscribers_count)",
    "z_reach": "ln(total_views / total_videos)",
    "z_engagement": "(double(total_likes) + total_comments) / total_views",
}


def build_channel_features(snapshot: StarDay) -> DataFrame:
    """Return z-scores of log subscribers, log views per video and engagement for channels with subscribers and views."""
    features = (
        snapshot.channel_totals.fillna(0, ["total_likes", "total_comments"])
        .filter(
            "subscribers_count > 0 AND total_views > 0 AND total_likes >= 0 AND total_comments >= 0"
        )
        .select(
            "channel_key", *(F.expr(sql).alias(name) for name, sql in FEATURES.items())
        )
    )
    mean_exprs = {f"{name}_mean": f"avg({name})" for name in FEATURES}
    stddev_exprs = {
        f"{name}_deviation": f"IF(min({name}) < max({name}), stddev_pop({name}), 0)"
        for name in FEATURES
    }
    materialised_df, stats = ScratchSpace(features.sparkSession).keep_measured(
        features, mean_exprs | stddev_exprs
    )

    def standardise(name: str) -> Column:
        mean = stats[f"{name}_mean"]
        stddev = stats[f"{name}_deviation"]
        return (F.col(name) - mean) / stddev if stddev else F.lit(0.0)

    return materialised_df.withColumns({name: standardise(name) for name in FEATURES})


def cluster_channels(snapshot: StarDay, num_clusters: int = 4) -> DataFrame:
    """Return the channel features with a `segment` assigned by k-means."""
    return with_clusters(
        build_channel_features(snapshot), list(FEATURES), num_clusters, "segment"
    )


def find_similar_channels(snapshot: StarDay, num_neighbours: int = 5) -> DataFrame:
    """Return each channel's nearest neighbours in feature space."""
    return nearest_neighbours(
        build_channel_features(snapshot), "channel_key", list(FEATURES), num_neighbours
    )


def fit_audience_model(snapshot: StarDay) -> DataFrame:
    """Fit views as a power law of subscribers and return each channel's `performance` (actual / expected views)."""
    channels = snapshot.channel_totals.filter(
        "subscribers_count > 0 AND total_views > 0"
    )
    log_views = F.log("total_views")
    log_subs = F.log("subscribers_count")
    coefficients = F.struct(
        F.regr_slope(log_views, log_subs).alias("exponent"),
        F.regr_intercept(log_views, log_subs).alias("level"),
    )
    fit = channels.agg(
        F.when(F.min("subscribers_count") < F.max("subscribers_count"), coefficients)
    )
    return (
        channels.withColumn("fit", fit.scalar())
        .withColumn(
            "expected_views",
            F.exp(F.col("fit.level") + F.col("fit.exponent") * log_subs),
        )
        .withColumn("performance", F.try_divide("total_views", "expected_views"))
        .select(
            "channel_key",
            "subscribers_count",
            "total_views",
            "fit.exponent",
            "expected_views",
            "performance",
        )
    )
