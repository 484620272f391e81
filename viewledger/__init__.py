"""A Spark warehouse for daily snapshots of video-platform statistics."""
