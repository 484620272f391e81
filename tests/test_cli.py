import json

import pyarrow.parquet as pq
import pytest

from tests.helpers import DAY, make_arrow_table, make_raw_record, utc
from viewledger import cli
from viewledger.cli import main, discover_queries
from viewledger.extract.api import HttpTransport
from viewledger.schemas import EXTRACTS, QUALITY_RULES


@pytest.fixture
def call(spark, capsys):
    def run_cli(*args):
        exit_code = main([str(arg) for arg in args], spark)
        return exit_code, capsys.readouterr().out

    return run_cli


def test_quality_gate_accepts_bounds_and_sql_checks_and_reports_invalid_checks_first(
    call, tmp_path
):
    (tmp_path / "2026-03-01.json").write_text(json.dumps([make_raw_record()]))
    sql_check = {
        "name": "day",
        "metric": "SELECT day(:run_date) FROM stg_video_snapshot",
        "comparison": ">",
        "threshold": 1,
    }
    gate_config = {
        "staging": {
            "bounds": {"volume_ratio": 2, "mistyped": 0},
            "queries": [sql_check],
        }
    }
    (tmp_path / "gates.json").write_text(json.dumps(gate_config))
    raw_args = ("--raw", tmp_path / "raw")
    call(
        "import-raw",
        "2026-03-01",
        "2026-03-01",
        "--pattern",
        tmp_path / "{date}.json",
        *raw_args
    )
    _, output = call(
        "replay",
        "2026-03-01",
        *raw_args,
        "--warehouse",
        tmp_path / "core",
        "--gates",
        tmp_path / "gates.json"
    )
    assert (
        "faulty checks: mistyped; failed checks: volume_ratio (1.0), day (1.0)"
        in output
    )


def test_core_is_rebuilt_from_imported_raw_files(call, tmp_path):
    (tmp_path / "2026-03-01.json").write_text(json.dumps([make_raw_record()]))
    raw_args = ("--raw", tmp_path / "raw")
    call(
        "import-raw",
        "2026-03-01",
        "2026-03-01",
        "--pattern",
        tmp_path / "{date}.json",
        *raw_args
    )
    assert call("rebuild", *raw_args, "--warehouse", tmp_path / "core") == (0, "")
    assert (
        "title of v1"
        in call("sql", "SELECT title FROM dim_video", "--root", tmp_path / "core")[1]
    )


def test_stream_processes_available_files_and_exits(call, tmp_path):
    (tmp_path / EXTRACTS.name).mkdir()
    extract_table = make_arrow_table(
        EXTRACTS,
        [make_raw_record(snapshot_date=DAY, extracted_at=utc(2026, 2, 28, 14))],
    )
    pq.write_table(extract_table, tmp_path / EXTRACTS.name / "first.parquet")
    assert call(
        "stream", "channels", "--landing", tmp_path, "--root", tmp_path / "live"
    ) == (0, "")
    assert (
        "name of c1"
        in call("sql", "SELECT * FROM live_channels", "--root", tmp_path / "live")[1]
    )


def test_fetch_uses_scope_file_and_api_key_from_environment(
    call, tmp_path, monkeypatch
):
    fetch_calls = []
    monkeypatch.setattr(
        cli,
        "fetch_pages",
        lambda scope, api, *_: fetch_calls.append((scope.collect(), api.transport)),
    )
    # The API key and URL are fake, and no requests are sent.
    monkeypatch.setenv(cli.API_KEY_ENV_VAR, "made-up-key")
    (tmp_path / "scope.csv").write_text("channel_id\nc1\n")
    call(
        "fetch",
        "--scope",
        tmp_path / "scope.csv",
        "--base-url",
        "https://api.invalid",
        "--pages",
        tmp_path / "pages",
    )
    assert fetch_calls == [
        ([("c1", None)], HttpTransport("https://api.invalid", "made-up-key"))
    ]


def test_every_query_is_listed_with_a_description(call):
    lines = call("queries")[1].splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(len(line.split()) > 3 for line in lines)
