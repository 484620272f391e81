"""Custom data quality checks whose metric is a user-defined SQL query."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from viewledger.quality.checks import Check, outcome
from viewledger.session import run_concurrently, create_small_dataframe

logger = logging.getLogger(__name__)

# Built-in checks on the daily loads, in the same format as user-defined checks.
LOAD_CHECKS = (
    Check(
        "active_without_fact",
        """SELECT count(*) FROM dim_video v
           ANTI JOIN fct_video_daily_snapshot f ON f.video_key = v.video_key AND f.snapshot_date = :run_date
           WHERE v.is_active""",
        "=",
        0,
    ),
    Check(
        "late_facts",
        """SELECT count(*) FROM fct_video_daily_snapshot
           WHERE unix_seconds(dwh_loaded_at) >= (unix_date(snapshot_date) + 1L) * 86400""",
        "=",
        0,
    ),
    Check(
        "facts_before_publication",
        """SELECT count(*) FROM fct_video_daily_snapshot JOIN dim_video USING (video_key)
           WHERE unix_seconds(published_at) >= (unix_date(snapshot_date) + 1L) * 86400""",
        "=",
        0,
    ),
    Check(
        "null_views_share",
        "SELECT avg(int(video_views IS NULL)) FROM fct_video_daily_snapshot WHERE snapshot_date = :run_date",
        "<",
        0.01,
    ),
)

# Fraction of active videos that the soft delete would deactivate. Useful as a check at the core gate.
MISSING_VIDEO_RATIO_SQL = """
    SELECT avg(int(f.video_key IS NULL)) FROM dim_video v
    LEFT JOIN fct_video_daily_snapshot f ON f.video_key = v.video_key AND f.snapshot_date = :run_date
    WHERE v.is_active"""


def run_query_checks(
    spark: SparkSession,
    checks: Sequence[Check],
    tables: Mapping[str, DataFrame],
    params: Mapping[str, Any],
) -> DataFrame:
    """Run checks whose metric is a scalar SQL query and return `check_name`, `value` and `outcome`.

    Queries can reference `tables` by name and `params` as `:name`. Each runs independently, so one that fails to
    parse, resolve or execute, or that returns multiple values, is reported as 'error' without affecting the others.
    """
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)

    def run_check(check: Check) -> tuple:
        query = check.metric.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
        try:
            (row,) = spark.sql(
                f"WITH {ctes} SELECT double((\n{query}\n))", dict(params), **tables
            ).collect()
        except (PySparkException, Py4JJavaError) as error:
            logger.error("check %s is faulty: %s", check.name, _summarise_error(error))
            return check.name, None, check.comparison, None, True
        return check.name, row[0], check.comparison, float(check.threshold), False

    results = create_small_dataframe(
        spark,
        run_concurrently(spark, (partial(run_check, check) for check in checks)),
        "check_name string, value double, comparison string, threshold double, faulty boolean",
    )
    return results.select("check_name", "value", outcome(results.faulty))


def _summarise_error(error: Exception) -> str:
    """Return a one-line summary of an error whose message may include full Java stack traces."""
    if isinstance(error, Py4JJavaError):
        cause = error.java_exception
        while cause.getCause():
            cause = cause.getCause()
        return cause.toString().partition("\n")[0]
    return str(error).strip().partition("\n")[0]
