"""Row-by-row Python reference implementation of the pipeline rules, used to verify the Spark jobs."""

import re
from collections import Counter, defaultdict
from datetime import datetime

from tests.helpers import read_rows
from viewledger import schemas


def count(text):
    if not re.fullmatch(r" *[+-]?[0-9]{1,18} *", text):
        raise ValueError(text)
    return int(text)


def instant(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z", text, re.ASCII):
        raise ValueError(text)
    return datetime.strptime(
        text, "%Y-%m-%dT%H:%M:%S.%f%z" if "." in text else "%Y-%m-%dT%H:%M:%S%z"
    )


def duration(text):
    match = re.fullmatch(
        r"P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?",
        text,
        re.ASCII,
    )
    if not match or text[-1] in "PT":
        raise ValueError(text)
    weeks, days, hours, minutes, seconds = (int(part or 0) for part in match.groups())
    total_seconds = (((weeks * 7 + days) * 24 + hours) * 60 + minutes) * 60 + seconds
    if total_seconds >= 2**31:
        raise ValueError(text)
    return total_seconds


CONVERTERS = {
    "subscribers_count": count,
    "channel_start_date": lambda text: instant(text).date(),
    "published_at": instant,
    "duration_iso": duration,
    "view_count": count,
    "like_count": count,
    "comment_count": count,
}


def parse_distinct_records(records):
    """Deduplicate raw records and parse their fields. A record with a malformed value becomes None."""

    def parse_record(row):
        try:
            return {
                name: CONVERTERS.get(name, str)(text) if text is not None else None
                for name, text in row
            }
        except ValueError:
            return None

    return [
        parse_record(row)
        for row in {
            tuple((name, row[name]) for name in schemas.RECORD_COLUMNS)
            for row in records
        }
    ]


def latest_raw_files(folder):
    extracts = defaultdict(list)
    for row in read_rows(folder, schemas.EXTRACTS):
        extracts[row["snapshot_date"], row["extracted_at"]].append(row)
    return {day: extracts[day, extracted_at] for day, extracted_at in sorted(extracts)}


def expected_rebuilt_videos(folder):
    """Return the expected state of each video after a rebuild from the raw archive."""
    extracts = latest_raw_files(folder)
    snapshots_by_video = defaultdict(dict)
    for day, records in extracts.items():
        valid_rows = [
            row
            for row in parse_distinct_records(records)
            if row
            and row["title"] is not None
            and row["published_at"]
            and row["duration_iso"]
            if len(row["video_id"]) <= 11 and len(row["channel_id"]) <= 24
        ]
        id_counts = Counter(row["video_id"] for row in valid_rows)
        for row in valid_rows:
            if id_counts[row["video_id"]] == 1:
                snapshots_by_video[row["video_id"]][day] = row
    return [
        {
            "video_id": video_id,
            "channel_id": snapshots[min(snapshots)]["channel_id"],
            "published_at": snapshots[min(snapshots)]["published_at"],
            "title": snapshots[max(snapshots)]["title"],
            "duration_seconds": snapshots[max(snapshots)]["duration_iso"],
            "video_views": snapshots[max(snapshots)]["view_count"],
            "first_date": min(snapshots),
            "last_date": max(snapshots),
            "snapshots": len(snapshots),
            "is_active": max(snapshots) == max(extracts),
            "deleted_on": min(
                (day for day in extracts if day > max(snapshots)), default=None
            ),
        }
        for video_id, snapshots in snapshots_by_video.items()
    ]
