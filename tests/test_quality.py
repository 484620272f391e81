import pytest

from tests.helpers import DAY, channel, fact, make_raw_record, video, write_tables
from viewledger.core.queries import core_constraint_report
from viewledger.errors import QualityGateFailed
from viewledger.quality import gates, queries
from viewledger.quality.checks import Check, enforce_checks, run_checks
from viewledger.quality.custom import run_query_checks
from viewledger.schemas import (
    CHANNEL_SCOPE,
    DIM_CHANNEL,
    DIM_VIDEO,
    FACTS,
    STAGING,
    WAREHOUSE_TABLES,
)
from viewledger.sources.folder import FolderSource

VALID_TABLES = {
    CHANNEL_SCOPE: [{"channel_id": "c1"}] * 2,
    DIM_CHANNEL: [channel()],
    DIM_VIDEO: [video()],
    FACTS: [fact()],
}


def failures(report):
    with pytest.raises(QualityGateFailed) as exc_info:
        enforce_checks(report)
    return [failure.partition(" ")[0] for failure in exc_info.value.failures]


def test_null_and_nan_metrics_fail_checks(spark):
    checks = [
        Check("null", "min(id)", ">=", 0),
        Check("nan", "count(*) + double('NaN')", ">", 0),
    ]
    assert failures(run_checks(spark.range(0), checks)) == ["null", "nan"]


def test_unknown_comparison_operator_raises():
    with pytest.raises(ValueError, match="comparison"):
        Check("rows", "count(*)", "~", 0)


def test_query_errors_are_isolated_and_reported_before_failed_checks(spark):
    queries_by_name = {
        "fails": "SELECT count(*) FROM numbers",
        "passes": "WITH few AS (SELECT * FROM numbers WHERE id < :bound) SELECT count_if('{a}' <> '') FROM few; ",
        "no_row": "SELECT id FROM numbers WHERE id < 0 -- a comment",
        "no_sql": "SELEC 1",
        "many_rows": "SELECT id FROM numbers",
        "many_columns": "SELECT 2, 2",
        "dies": "SELECT max(int(raise_error(string(id)))) FROM numbers",
    }
    checks = [Check(name, query, "=", 2) for name, query in queries_by_name.items()]
    report = run_query_checks(spark, checks, {"numbers": spark.range(5)}, {"bound": 2})
    with pytest.raises(QualityGateFailed) as exc_info:
        enforce_checks(report)
    assert str(exc_info.value) == (
        "faulty checks: no_sql, many_rows, many_columns, dies; failed checks: fails (5.0), no_row (None)"
    )


def test_check_thresholds_can_be_overridden(spark, tmp_path):
    source = FolderSource(
        spark, write_tables(tmp_path, VALID_TABLES | {STAGING: [make_raw_record()]})
    )
    assert failures(gates.run_staging_gate(source, DAY, {"missing_title": 1})) == [
        "missing_title"
    ]
    bounds = {
        "dim_channel.min_subscribers_count": 10**6,
        f"{FACTS.name}.rows_for_ds": 1,
    }
    assert failures(
        gates.run_core_gate(
            source, gates.profile_facts(source.read(FACTS)), DAY, bounds=bounds
        )
    ) == list(bounds)
    marts = {"rates": spark.sql("SELECT 0.5 AS likes_rate")}
    assert failures(gates.run_marts_gate(marts, {"rates.max_likes_rate": 0.4})) == [
        "rates.max_likes_rate"
    ]
