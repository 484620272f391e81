import json
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.helpers import (
    DAY,
    channel,
    make_df,
    make_raw_record,
    collect_rows,
    utc,
    video,
)
from viewledger.errors import EmptyExtract
from viewledger.schemas import (
    DIM_CHANNEL,
    DIM_VIDEO,
    EXTRACTS,
    FACTS,
    RAW_RECORDS,
    STAGING,
)
from viewledger.sources.array_files import read_array_files, write_array_files
from viewledger.sources.raw_archive import RawArchive
from viewledger.sources.scratch import ScratchSpace, get_scratch_root

PREVIOUS_DAY = date(2026, 2, 27)
NO_GRACE = timedelta(0)


def channels(spark, *keys):
    return make_df(spark, DIM_CHANNEL, [channel(key) for key in keys])


def channel_keys(store):
    return sorted(row.channel_key for row in store.read(DIM_CHANNEL).collect())


def test_conform_fills_missing_columns_but_preserves_explicit_nulls(spark):
    input_df = make_df(spark, DIM_VIDEO, [video(dwh_loaded_at=None)]).drop(
        "is_active", "dwh_updated_at", "deleted_at"
    )
    conformed_df = DIM_VIDEO.conform(
        input_df.select(*reversed(input_df.columns)), utc(2026, 3, 1, 14)
    )
    assert conformed_df.dtypes == list(DIM_VIDEO.columns.items())
    assert collect_rows(conformed_df) == [
        video(dwh_loaded_at=None, dwh_updated_at=utc(2026, 3, 1, 14))
    ]


def test_scratch_space_uses_shared_directory_and_is_removed_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        materialized_df, metrics = scratch.keep_measured(
            spark.range(4), {"total": "sum(id)"}
        )
        scratch_dir = Path(
            materialized_df.inputFiles()[0].removeprefix("file://")
        ).parent
        assert (materialized_df.count(), metrics, str(scratch_dir.parent)) == (
            4,
            {"total": 6},
            get_scratch_root(spark),
        )
    assert not scratch_dir.exists()


def test_get_scratch_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_archive_overwrites_one_date_partition_and_keeps_text_unescaped(
    spark, tmp_path
):
    archive = RawArchive(spark, tmp_path)
    latest = make_raw_record("v3", title="été 😀", view_count=None)
    for day, row in (
        (PREVIOUS_DAY, make_raw_record("v1")),
        (DAY, make_raw_record("v2")),
        (DAY, latest),
    ):
        assert archive.write(make_df(spark, STAGING, [row, row]), day) == 2
    with pytest.raises(EmptyExtract):
        archive.write(STAGING.empty(spark), DAY)
    assert collect_rows(archive.read(PREVIOUS_DAY)) == [make_raw_record("v1")] * 2
    assert collect_rows(archive.read(DAY)) == [latest] * 2
    text = "".join(
        path.read_text("utf-8")
        for path in tmp_path.glob(f"*/*/snapshot_date={DAY}/*.json")
    )
    assert "été 😀" in text and '"view_count":null' in text


def test_only_newer_extract_overwrites_date_partition(spark, tmp_path):
    def ingest(*extracts):
        rows = [
            make_raw_record(
                f"v{hour}", snapshot_date=day, extracted_at=utc(2026, 3, 1, hour)
            )
            for day, hour in extracts
        ]
        return RawArchive(spark, tmp_path).write_extracts(
            make_df(spark, EXTRACTS, rows)
        )

    assert ingest((PREVIOUS_DAY, 8), (DAY, 14)) == [PREVIOUS_DAY, DAY]
    original_version = RawArchive(spark, tmp_path).versions()[PREVIOUS_DAY]
    assert ingest((PREVIOUS_DAY, 8), (DAY, 9), (DAY, 22)) == [DAY]
    assert ingest((DAY, 20)) == []
    archive = RawArchive(spark, tmp_path)
    assert (collect_rows(archive.read(DAY)), archive.versions()[PREVIOUS_DAY]) == (
        [make_raw_record("v22")],
        original_version,
    )


def test_older_extract_does_not_overwrite_directly_written_partition(spark, tmp_path):
    archive = RawArchive(spark, tmp_path)
    archive.write(make_df(spark, STAGING, [make_raw_record("new")]), DAY)
    archive.write_dates(
        make_df(
            spark, RAW_RECORDS, [make_raw_record("new", snapshot_date=PREVIOUS_DAY)]
        )
    )
    stale_records = [
        make_raw_record("old", snapshot_date=day, extracted_at=utc(2020, 1, 1))
        for day in (PREVIOUS_DAY, DAY)
    ]
    assert archive.write_extracts(make_df(spark, EXTRACTS, stale_records)) == []
    assert [
        (row["video_id"], row["extracted_at"] > utc(2020, 1, 1))
        for row in collect_rows(archive.read_extracts())
    ] == [("new", True)] * 2


def test_array_files_are_valid_indented_json(spark, tmp_path):
    records = [
        make_raw_record("v1", title="two\nlines", like_count=None),
        make_raw_record("v2"),
    ]
    records_df = make_df(
        spark, RAW_RECORDS, [row | {"snapshot_date": DAY} for row in records]
    ).coalesce(1)
    pattern = write_array_files(records_df, str(tmp_path / "arrays"))
    (file,) = Path(pattern.format(date=DAY)).glob("part-*")
    assert json.loads(file.read_text()) == records
    assert file.read_text().startswith('[\n  {\n    "video_id"')


def test_read_array_files_reports_missing_dates_and_raises_on_malformed_json(
    spark, tmp_path
):
    pattern = str(tmp_path / "videos_{date}.json")
    text = json.dumps([make_raw_record()], indent=2)
    Path(pattern.format(date=DAY)).write_text(text)
    records, missing_dates = read_array_files(spark, pattern, [PREVIOUS_DAY, DAY])
    assert (collect_rows(records), missing_dates) == (
        [make_raw_record() | {"snapshot_date": DAY}],
        [PREVIOUS_DAY],
    )
    # Truncate the JSON to simulate a corrupt file.
    Path(pattern.format(date=PREVIOUS_DAY)).write_text(text[:-20])
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_array_files(spark, pattern, [PREVIOUS_DAY])[0].collect()
