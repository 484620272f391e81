"""User-supplied configuration for the staging, core and marts quality gates."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.marts.definitions import MARTS
from viewledger.quality.checks import Check, enforce_checks
from viewledger.quality.custom import run_query_checks
from viewledger.quality.declared import evaluate_rules
from viewledger.quality.gates import (
    Thresholds,
    ExpectedSize,
    run_core_gate,
    run_marts_gate,
    run_staging_gate,
    get_cached_fact_profile,
)
from viewledger.schemas import NAMED_RULES, STAGING, WAREHOUSE_TABLES
from viewledger.sources.store import Store

_CHECKED_TABLES = (*WAREHOUSE_TABLES, *(mart.table for mart in MARTS))


@dataclass(frozen=True)
class GateSettings:
    """Threshold overrides (`bounds`) for a gate's built-in checks, plus custom checks defined as scalar SQL `queries`.

    Queries can reference staging, core and mart tables by name, as of that gate, and the run date as `:run_date`.
    """

    bounds: Thresholds = field(default_factory=dict)
    queries: Sequence[Check] = ()

    @classmethod
    def from_json(cls, settings: Mapping) -> GateSettings:
        return cls(
            **{
                **settings,
                "queries": [Check(**check) for check in settings.get("queries", ())],
            }
        )


@dataclass(frozen=True)
class QualityConfig:
    """The expected core `size`, declarative `rules` in the `quality_rules` format, and per-gate settings.

    Each rule is evaluated at the gate for its table's layer. A rule on an unknown table is invalid and fails the core
    gate. Each `enforce_on_*` method returns its gate's metric values or raises `QualityGateFailed`.
    """

    size: ExpectedSize | None = None
    rules: DataFrame | None = None
    staging: GateSettings = GateSettings()
    core: GateSettings = GateSettings()
    marts: GateSettings = GateSettings()

    def enforce_on_staging(self, warehouse: Store, run_date: date) -> dict:
        report = run_staging_gate(warehouse, run_date, self.staging.bounds)
        return self._enforce("staging", self.staging, report, warehouse, run_date)

    def enforce_on_core(self, warehouse: Store, run_date: date) -> dict:
        report = run_core_gate(
            warehouse,
            get_cached_fact_profile(warehouse),
            run_date,
            self.size,
            self.core.bounds,
        )
        return self._enforce("core", self.core, report, warehouse, run_date)

    def enforce_on_marts(self, warehouse: Store, run_date: date) -> dict:
        report = run_marts_gate(
            {mart.name: warehouse.read(mart.table) for mart in MARTS}, self.marts.bounds
        )
        return self._enforce("marts", self.marts, report, warehouse, run_date)

    def stamp(self) -> str:
        """Return a hash of the configuration that changes whenever a configured check changes."""
        rules = None if self.rules is None else sorted(map(repr, self.rules.collect()))
        hash_inputs = (
            self.size and self.size.min_videos,
            rules,
            self.staging,
            self.core,
            self.marts,
        )
        return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()

    def _enforce(
        self,
        layer: str,
        settings: GateSettings,
        report: DataFrame,
        warehouse: Store,
        run_date: date,
    ) -> dict:
        reports = [report]
        if self.rules is not None:
            rules = NAMED_RULES.conform(self.rules).withColumn(
                "rule_id", F.expr("nvl(rule_name, string(rule_id))")
            )
            reports.append(
                evaluate_rules(
                    rules.filter(_rule_layer() == layer), warehouse, _CHECKED_TABLES
                )
            )
        if settings.queries:
            tables = {table.name: warehouse.read(table) for table in _CHECKED_TABLES}
            reports.append(
                run_query_checks(
                    warehouse.spark, settings.queries, tables, {"run_date": run_date}
                )
            )
        return enforce_checks(*reports, expected=list(settings.bounds))


DEFAULT_QUALITY_CONFIG = QualityConfig()


def _rule_layer() -> Column:
    table_name = F.col("table_name")
    mart_names = [mart.name for mart in MARTS]
    return (
        F.when(table_name == STAGING.name, "staging")
        .when(table_name.isin(mart_names), "marts")
        .otherwise("core")
    )
