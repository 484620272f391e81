"""DataFrame operators that Spark lacks, or supports only by shuffling an entire group to a single task."""
