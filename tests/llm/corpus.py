"""Helpers for building small test corpora. All texts, ids and addresses in these tests are synthetic."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import assert_same_rows

SYLLABLES = "ka lo mi ren tu sha vé ño bar ist".split()


def words(count, seed, vocabulary=900):
    rng = random.Random(seed)
    return [
        "".join(SYLLABLES[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(count)
    ]


def prose(count, seed, vocabulary=900):
    """Generate a text of `count` random words, with eight words per sentence and forty per line."""
    tokens = words(count, seed, vocabulary)
    sentences = [
        " ".join(tokens[i : i + 8]).capitalize() + "." for i in range(0, count, 8)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 5]) for i in range(0, len(sentences), 5)
    )


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "One"),
    (9005, "ÀB Ab aB\u00a0ab\u2028ab \x00 😀 日本語"),
    (None, prose(90, "no id")),
    (9006, prose(90, "repeated")),
    (9006, prose(90, "repeated")),
    (9006, prose(90, "same id")),
    (-7, prose(30_000, "long")),
]


def documents(spark, rows, **extra_columns):
    """Build a `(doc_id, text)` DataFrame with three partitions and a constant value for each extra column."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array([value] * len(rows), pa.string())
            for name, value in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def conflicting_columns(*names):
    """Return extra columns whose names collide with an operator's output or internal columns, or need quoting."""
    return dict.fromkeys([*names, "_key", "_value", "_fields", "odd.name"], "extra") | {
        "lang": None
    }


def assert_passed_through(rows, *names):
    for name in (*names, "_key", "_value", "_fields", "odd.name"):
        assert {row[name] for row in rows} == {"extra"}


def assert_same(actual, expected):
    actual_counts, expected_counts = (
        Counter(repr(tuple(row)) for row in rows) for rows in (actual, expected)
    )
    unexpected, missing = (
        [row[:150] for row in rows]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert actual_counts == expected_counts, f"surplus {unexpected}, missing {missing}"


def read_table(folder, name):
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def assert_matches_sql(df, sql, folder):
    """Assert that the DataFrame matches the DuckDB query in types and values, for the columns the query returns."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        expected = connection.sql(sql).to_arrow_table()
    actual = df.select(expected.schema.names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
