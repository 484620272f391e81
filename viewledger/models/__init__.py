"""Models for partner and format recommendations. Spark aggregates the data; only small summaries reach the driver."""
