"""Helpers for building small test tables and comparing results. All ids, names and texts are synthetic."""

import json
import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from viewledger import schemas

INPUT_TABLES = (
    schemas.CHANNEL_SCOPE,
    schemas.CHANNEL_PAGES,
    schemas.PLAYLIST_PAGES,
    schemas.VIDEO_PAGES,
    schemas.EXTRACTS,
    schemas.LOADED_EXTRACTS,
    schemas.QUALITY_RULES,
    *schemas.WAREHOUSE_TABLES,
)
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "array<int>": pa.list_(pa.int32()),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

DAY = date(2026, 2, 28)


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def make_raw_record(video_id="v1", channel_id="c1", **overrides):
    """Build a valid raw record, with optional field overrides."""
    return {
        "video_id": video_id,
        "channel_id": channel_id,
        "channel_name": f"name of {channel_id}",
        "subscribers_count": "20000",
        "channel_start_date": "2020-01-01T00:00:00Z",
        "title": f"title of {video_id}",
        "published_at": "2026-02-20T10:00:00Z",
        "duration_iso": "PT1M",
        "view_count": "20000",
        "like_count": "100",
        "comment_count": "10",
    } | overrides


def channel(key=1, **overrides):
    return {
        "channel_key": key,
        "channel_id": f"c{key}",
        "channel_name": f"name of c{key}",
        "subscribers_count": 20_000,
        "channel_start_date": date(2020, 1, 1),
        "dwh_loaded_at": utc(2026, 1, 1),
        "dwh_updated_at": utc(2026, 1, 1),
    } | overrides


def video(key=1, channel_key=1, **overrides):
    return {
        "video_key": key,
        "video_id": f"v{key}",
        "channel_key": channel_key,
        "title": f"title of v{key}",
        "published_at": utc(2026, 2, 20, 10),
        "duration_seconds": 60,
        "is_active": True,
        "deleted_at": None,
        "dwh_loaded_at": utc(2026, 1, 1),
        "dwh_updated_at": utc(2026, 1, 1),
    } | overrides


def fact(
    video_key=1,
    channel_key=1,
    day=DAY,
    views=20_000,
    likes=100,
    comments=10,
    **overrides,
):
    return {
        "video_key": video_key,
        "channel_key": channel_key,
        "snapshot_date": day,
        "video_views": views,
        "video_likes": likes,
        "video_comments": comments,
        "dwh_loaded_at": utc(day.year, day.month, day.day, 14),
    } | overrides


def make_channel_item(channel_id):
    return {
        "id": "not the id asked for",
        "snippet": {
            "title": f"name of {channel_id}",
            "publishedAt": "2020-01-01T00:00:00Z",
        },
        "contentDetails": {"relatedPlaylists": {"uploads": f"uploads of {channel_id}"}},
        "statistics": {"subscriberCount": "20000", "hiddenSubscriberCount": False},
    }


def make_playlist_item(video_id):
    return {"contentDetails": {"videoId": video_id}}


def make_video_item(video_id):
    return {
        "id": video_id,
        "snippet": {
            "title": f"title of {video_id}",
            "publishedAt": "2026-02-20T10:00:00Z",
        },
        "contentDetails": {"duration": "PT1M", "contentRating": {}},
        "statistics": {"viewCount": "20000", "likeCount": "100", "commentCount": "10"},
    }


def make_response(items, **body_fields):
    return {
        "fetched_at": utc(2026, 3, 8, 14),
        "http_status": 200,
        "body": json.dumps({"items": items, **body_fields}),
    }


def make_arrow_table(table, rows):
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_tables(folder, rows_by_table):
    """Write all input tables to `folder` as Parquet. Tables missing from `rows_by_table` are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            Path(folder) / f"{table.name}.parquet",
        )
    return str(folder)


def read_rows(folder, table):
    return pq.read_table(Path(folder) / f"{table.name}.parquet").to_pylist()


def collect_rows(df):
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def with_run_date(sql, run_date):
    """Rewrite the date literals in a mart's SQL for the given run date."""
    return sql.replace("2026-02-28", str(run_date)).replace(
        "2026-01-29", str(run_date - timedelta(30))
    )


def run_sql(sql, folder):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{folder}/{table.name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match in any order, counting duplicates and comparing floats to nine digits."""

    def sort_key(row):
        values = (row[name] for name in sorted(row))
        return [
            (
                value is None,
                f"{value + 0:.6g}" if isinstance(value, float) else str(value),
            )
            for value in values
        ]

    def values_equal(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            values_equal(actual_row[name], expected_row[name]) for name in expected_row
        ), f"\n   found {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql, folder):
    """Assert that the DataFrame has the same column names, column order, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, folder)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
