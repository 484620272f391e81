"""Generate small random tables full of edge cases. All data, including the corrupted text, is synthetic.

Only the table constraints hold: required columns are non-null, keys are unique, and repeated requests are exact duplicates.
"""

import copy
import json
import random
from datetime import date, timedelta

from tests.helpers import (
    DAY,
    channel,
    make_channel_item,
    fact,
    make_playlist_item,
    make_raw_record,
    utc,
    video,
    make_video_item,
)
from viewledger import schemas

TEXTS = ["Plain", "plain", " plain ", "", "null", 'a "b" \\ c', "two\nlines\r\n"]
# One letter in NFC and NFD form, and two characters whose UTF-16 sort order is the reverse of their code point order.
TEXTS += ["\u00e9", "e\u0301", "\U0001f600", "\uffee", "x" * 3000]
COUNTS = [
    None,
    "0",
    " 12 ",
    "+7",
    "-3",
    "007",
    "",
    "12x",
    "1.5",
    "１２",
    "\t1",
    "1\n",
    "9" * 19,
    "3000000000",
]
INSTANTS = [
    None,
    "2024-02-29T23:59:59.999999Z",
    "2026-02-28T00:00:00.5Z",
    "1969-12-31T23:59:59Z",
    "2026-02-30T10:00:00Z",
    "2026-02-01T24:00:00Z",
    "2026-02-01T10:00:60Z",
    "0000-01-01T00:00:00Z",
    "2026-02-01T10:00:00+01:00",
    "2026-02-01",
    "",
]
DURATIONS = [None, "P0D", "PT0S", "P1W2DT3H4M5S", "PT2147483647S"]
DURATIONS += ["PT2147483648S", "P", "PT", "P1DT", "P1M", "pt1s", ""]
TAGS = ["Spark", " spark ", "SPARK\t", "ÉTÉ", "ete", "", " ", None, "ΟΔΟΣ", "İz"]
CHANNEL_KEYS = [-5, *range(1, 24), 2**40]
ORPHAN_CHANNEL, ORPHAN_VIDEO = 2**41, 2**42


def tables(seed):
    rng = random.Random(seed)
    videos = [_random_video(rng, key) for key in [-1, *range(1, 160)]]
    return {
        schemas.DIM_CHANNEL: [_random_channel(rng, key) for key in CHANNEL_KEYS],
        schemas.DIM_VIDEO: videos,
        schemas.FACTS: [
            row
            for video_row in [*videos, video(ORPHAN_VIDEO, 2)]
            for row in _random_facts(rng, video_row)
        ],
        schemas.STAGING: _random_records(rng, 200),
        schemas.EXTRACTS: _random_extracts(rng),
        schemas.CHANNEL_SCOPE: [
            {"channel_id": f"c{rng.randrange(45)}"} for _ in range(90)
        ],
        schemas.CHANNEL_PAGES: [
            _random_channel_page(rng, fetch_id) for fetch_id in range(60)
        ],
        schemas.PLAYLIST_PAGES: _build_request_log(
            rng,
            [
                page
                for fetch_id in range(62)
                for page in _random_playlist_pages(rng, fetch_id)
            ],
        ),
        schemas.VIDEO_PAGES: _build_request_log(
            rng, [_random_video_page(rng, rng.randrange(62)) for _ in range(120)]
        ),
        schemas.QUALITY_RULES: [_random_rule(rng, rule_id) for rule_id in range(150)],
        schemas.LOADED_EXTRACTS: [
            row | {"snapshot_date": row["snapshot_date"] - timedelta(15)}
            for row in _random_extracts(rng)
        ],
    }


def _maybe_edge_case(rng, probability, edge_cases, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_channel_key(rng):
    return _maybe_edge_case(rng, 0.65, [*CHANNEL_KEYS, ORPHAN_CHANNEL], 1)


def _random_channel(rng, key):
    start_dates = [
        None,
        date(2024, 2, 29),
        date(2020, 2, 28),
        date(2020, 3, 1),
        date(2026, 9, 1),
        date(2027, 2, 28),
    ]
    return channel(
        key,
        channel_name=rng.choice([None, "Twin", "Twin", "twin", f"name {key}"]),
        subscribers_count=rng.choice(
            [None, 0, -4, 9_999, 10_000, 10_000, rng.randrange(10**4, 10**7), 10**10]
        ),
        channel_start_date=rng.choice(start_dates),
        dwh_updated_at=rng.choice([None, utc(2025, 1, 1), utc(2026, 2, 1)]),
    )


def _random_video(rng, key):
    boundary_timestamps = [
        utc(2026, 1, 29),
        utc(2026, 1, 29, 0, 0, 0, 1),
        utc(2026, 2, 15),
        utc(2026, 3, 1),
    ]
    boundary_timestamps.append(utc(1969, 12, 31, 23, 30))
    default_timestamp = utc(2026, 2, 28) - timedelta(seconds=rng.randrange(10**7))
    return video(
        key,
        _random_channel_key(rng),
        title=rng.choice(TEXTS),
        published_at=_maybe_edge_case(rng, 0.3, boundary_timestamps, default_timestamp),
        duration_seconds=rng.choice(
            [None, 0, 179, 180, 419, 420, 899, 900, 1799, 1800]
        ),
        is_active=rng.random() < 0.8,
        deleted_at=rng.choice([None, utc(2026, 2, 2)]),
        dwh_loaded_at=rng.choice([None, utc(2025, 1, 1), utc(2026, 2, 1)]),
    )


def _random_facts(rng, video_row):
    channel_key = video_row["channel_key"]
    views = rng.choice([0, 2_000, 65_530, 10**6, 10**7, 3 * 10**9])
    for day in (
        DAY - timedelta(days_ago) for days_ago in range(30, -2, -1) if days_ago != 12
    ):
        channel_key = _maybe_edge_case(
            rng, 0.003, [*CHANNEL_KEYS, ORPHAN_CHANNEL], channel_key
        )
        views += rng.choice([0, 0, 20, 20, 20, 100, 5_000, -30]) if views else 0
        if rng.random() < (0.85 if day <= DAY else 0.2):
            yield fact(
                video_row["video_key"],
                channel_key,
                day,
                _maybe_edge_case(rng, 0.15, [None, 0, 2_000, -8], views),
                _maybe_edge_case(rng, 0.2, [None, -1, 29, 10**6], views // 50),
                _maybe_edge_case(rng, 0.2, [None, 0, -2], views // 999),
                dwh_loaded_at=utc(day.year, day.month, day.day)
                + timedelta(hours=rng.choice([0, 14, 23.99, 24])),
            )


def _random_records(rng, count):
    rows = []
    for number in rng.sample(range(int(count * 1.2)), count):
        default_channel_id = f"c{number % 30 if number % 3 else 1}"
        channel_id = _maybe_edge_case(
            rng, 0.03, ["c" * 24, "c" * 24 + "x", "d" * 30, "C1"], default_channel_id
        )
        row = make_raw_record(
            _maybe_edge_case(
                rng,
                0.08,
                ["v1", "V1", "v" * 11, "v" * 12, f"{number:012}"],
                f"v{number}",
            ),
            channel_id,
        )
        row["view_count"] = str(rng.randrange(300))
        for column, probability, edge_cases in (
            ("channel_name", 0.02, [None, *TEXTS]),
            ("subscribers_count", 0.05, [" 20000", "+20000", *COUNTS]),
            ("channel_start_date", 0.04, ["2020-01-01T23:00:00Z", *INSTANTS]),
            ("title", 0.3, [None, *TEXTS]),
            ("published_at", 0.1, INSTANTS),
            ("duration_iso", 0.2, DURATIONS),
            *(
                (count_column, 0.1, COUNTS)
                for count_column in ("view_count", "like_count", "comment_count")
            ),
        ):
            row[column] = _maybe_edge_case(rng, probability, edge_cases, row[column])
        rows += [row] * _maybe_edge_case(rng, 0.1, [2, 5], 1)
    return rows


def _random_extracts(rng):
    extract_times = [
        (1, 14),
        (2, 14),
        (2, 22),
        (3, 14),
        (5, 14),
        (6, 9),
        (6, 40),
        (7, 14),
    ]
    rows = [
        row
        | {
            "snapshot_date": date(2026, 3, day),
            "extracted_at": utc(2026, 3, day) + timedelta(hours=hours),
        }
        for day, hours in extract_times
        for row in _random_records(rng, 60)
    ]
    return rng.sample(rows, len(rows))


def _corrupt_field(rng, item):
    """Return a copy of the item with one field, at any depth, removed, set to null or given the wrong type."""
    item = node = copy.deepcopy(item)
    while (
        isinstance(node[key := rng.choice(list(node))], dict)
        and node[key]
        and rng.random() < 0.8
    ):
        node = node[key]
    node[key] = rng.choice([None, None, 5, True, ["x"], {"title": 1}, "text", ""])
    if node[key] is None and rng.random() < 0.5:
        del node[key]
    return item


def _random_response(rng, items, error_rate, **extra_fields):
    items = [
        (
            _corrupt_field(rng, item)
            if rng.random() < error_rate / len(items) and item
            else item
        )
        for item in items
    ]
    body = json.dumps(
        {"items": items, **extra_fields},
        ensure_ascii=rng.random() < 0.5,
        indent=rng.choice([None, 1]),
    )
    edge_case_bodies = [
        None,
        "",
        "null",
        "[]",
        "{}",
        '{"items": null}',
        '{"items": {}}',
        '{"items": [null]}',
        '{"items": [1]}',
    ]
    edge_case_bodies += [
        body[:-9],
        body + "x",
        body + "}",
        f"[{body}]",
        body.replace('"', "'"),
        f" {body}\n",
    ]
    return {
        "fetched_at": utc(2026, 3, 8, 14)
        + timedelta(seconds=rng.choice([0, 0, 0, 59.999, 60, 1200, 1200.001])),
        "http_status": _maybe_edge_case(
            rng, error_rate / 2, [None, 204, 404, 429, 503], 200
        ),
        "body": _maybe_edge_case(rng, error_rate, edge_case_bodies, body),
    }


def _random_channel_page(rng, fetch_id):
    channel_id = f"c{rng.randrange(40)}"
    items = [
        make_channel_item(channel_id),
        *_maybe_edge_case(
            rng, 0.2, [[{}], [{"snippet": 1}], [make_channel_item("other")]], []
        ),
    ]
    return {
        "fetch_id": fetch_id,
        "channel_id": channel_id,
        **_random_response(rng, items, 0.2),
    }


def _random_playlist_pages(rng, fetch_id):
    n_pages = rng.choice([0, 1, 1, 2, 4, 9])
    for page_index in range(n_pages):
        tokens = [None, "", "start", "end", *(f"t{i}" for i in range(n_pages))]
        items = [
            make_playlist_item(f"v{rng.randrange(40)}")
            for _ in range(rng.choice([0, 1, 7, 49, 50]))
        ]
        next_token = _maybe_edge_case(
            rng,
            0.15,
            tokens,
            f"t{page_index + 1}" if page_index + 1 < n_pages else None,
        )
        yield {
            "fetch_id": fetch_id,
            "playlist_id": f"uploads {fetch_id}",
            "page_token": _maybe_edge_case(
                rng, 0.15, tokens, f"t{page_index}" if page_index else None
            ),
            **_random_response(rng, items, 0.05, nextPageToken=next_token),
        }


def _random_video_page(rng, fetch_id):
    items = [
        make_video_item(f"v{rng.randrange(200)}")
        for _ in range(rng.choice([0, 1, 3, 12]))
    ]
    for item in items:
        item["snippet"]["title"] = rng.choice([*TEXTS, '"title": 5'])
        item["snippet"]["tags"] = rng.sample(TAGS, rng.randrange(4))
        item["statistics"] = {
            name: _maybe_edge_case(rng, 0.2, COUNTS, count)
            for name, count in item["statistics"].items()
            if rng.random() < 0.8
        }
        item["localized"] = _maybe_edge_case(rng, 0.1, [{"title": 5, "tags": [1]}], {})
    return {"fetch_id": fetch_id, **_random_response(rng, items, 0.12)}


def _build_request_log(rng, pages):
    """Assign request IDs to pages from both dense and sparse ranges, and duplicate some of the entries."""
    request_ids = rng.sample(
        [*range(-100, 300), *range(0, 2**62, 2**53 + 1)][1:], len(pages)
    )
    entries = [
        page | {"request_id": request_id}
        for request_id, page in dict(zip(request_ids, pages, strict=True)).items()
    ]
    return entries + rng.sample(entries, len(entries) // 8)


def _random_rule(rng, rule_id):
    table = rng.choice(schemas.WAREHOUSE_TABLES)
    metric = rng.choice(
        ["row_count", "missing_count", "missing_count", "duplicate_count", "min", "max"]
    )
    return {
        "rule_id": rule_id,
        "table_name": _maybe_edge_case(
            rng, 0.1, [None, "DIM_VIDEO", "channel_scope"], table.name
        ),
        "metric": _maybe_edge_case(rng, 0.1, [None, "median", "min "], metric),
        "column_name": _maybe_edge_case(
            rng, 0.15, [None, "*", "Title", "1) --"], rng.choice(list(table.columns))
        ),
        "comparison": _maybe_edge_case(
            rng, 0.1, [None, "!=", "=="], rng.choice(["=", "<", "<=", ">", ">="])
        ),
        "threshold": rng.choice(
            [None, float("nan"), float("inf"), 0.0, 0.0, 0.0, 1.0, 25.0, 160.0, -0.5]
        ),
    }
