"""Test sketches and models against brute-force results and held-out data."""

from datetime import date

import numpy as np
import pytest

from tests.helpers import (
    read_rows,
    write_tables,
)
from viewledger.analytics import sketches
from viewledger.models import queries, sql
from viewledger.schemas import CORE_TABLES, DIM_CHANNEL, DIM_VIDEO, EXTRACTS, FACTS
from viewledger.sources.folder import FolderSource


def table(df):
    return df.toArrow().to_pandas()


def copy_with_modified_table(source_dir, target_dir, table_to_modify, transform):
    """Copy the core tables to `target_dir`, applying `transform` to each row of `table_to_modify`."""
    tables = {table: read_rows(source_dir, table) for table in CORE_TABLES}
    return write_tables(
        target_dir,
        tables | {table_to_modify: [transform(row) for row in tables[table_to_modify]]},
    )


def squared_distances(points, other_points):
    return ((points[:, None] - other_points[None]) ** 2).sum(axis=2)


def test_merged_sketches_estimate_distinct_count_over_date_range(spark, sample_dir):
    start_date = date(2026, 3, 3)
    end_date = date(2026, 3, 5)
    sketches_df = sketches.daily_sketches(
        FolderSource(spark, sample_dir).read(EXTRACTS)
    )
    video_ids = {
        row["video_id"]
        for row in read_rows(sample_dir, EXTRACTS)
        if start_date <= row["snapshot_date"] <= end_date
    }
    assert sketches.distinct_between(
        sketches_df, start_date, end_date
    ).first().videos == pytest.approx(len(video_ids), rel=0.05)
