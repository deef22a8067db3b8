"""Scheduled daily pipeline, from landed API responses to the validated mart."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from tidemark.operators.ingest import DAILY
from tidemark.plans import checks, curate, layers, loads, stage
from tidemark.quality.verdict import Verdict, require_passed
from tidemark.session import run_concurrently
from tidemark.sources.inputs import Inputs
from tidemark.sources.lake import (
    DIM_ASSET,
    FACT_MARKET_DAILY,
    RAW_PRICES,
    RAW_SENTIMENT,
    STG_PRICES,
    STG_SENTIMENT,
    Lake,
)
from tidemark.sources.tables import TableSpec

log = logging.getLogger(__name__)

_STAGING_TABLES = (
    RAW_PRICES,
    RAW_SENTIMENT,
    stage.ROLLBACKS,
    STG_PRICES,
    STG_SENTIMENT,
)
_MODEL_TABLES = (STG_PRICES, STG_SENTIMENT, DIM_ASSET, FACT_MARKET_DAILY)


def daily_run(
    lake: Lake, inputs: Inputs, now: datetime, *, enforce: bool = False
) -> list[Verdict]:
    """Load, validate and stage both feeds, run the quality gates, build and test the models, and record all results.

    With ``enforce``, a failed check raises ``QualityError`` before the next layer is written. An interrupted run is
    safe to rerun: loads ingest only new responses, and completed rebuilds are skipped.
    """
    suite_results: list[Verdict] = []

    def handle_results(*results: Verdict) -> None:
        suite_results.extend(results)
        if enforce:
            require_passed(*results)

    def load_and_check_prices() -> Verdict:
        loads.load_prices(lake, inputs)
        return checks.run_load_gate(lake, RAW_PRICES, now)

    def load_and_check_sentiment() -> Verdict:
        loads.load_sentiment(lake, inputs, DAILY.name)
        return checks.run_load_gate(lake, RAW_SENTIMENT, now)

    layers.set_up(lake)
    try:
        handle_results(
            *run_concurrently(
                lake.spark, load_and_check_prices, load_and_check_sentiment
            )
        )
        _run_if_changed(
            lake, "staging", _STAGING_TABLES, lambda: stage.refresh_all(lake, now)
        )
        handle_results(checks.run_quality_gates(lake, now))
        _run_if_changed(
            lake, "models", _MODEL_TABLES, lambda: curate.build_models(lake, now)
        )
        handle_results(checks.run_data_tests(lake, now))
    finally:
        checks.record_results(lake, suite_results, now)
    return suite_results


def _run_if_changed(
    lake: Lake, step_name: str, specs: Sequence[TableSpec], step: Callable[[], None]
) -> None:
    """Run a step only if a table it reads or writes has changed since its last successful run."""

    def sum_versions() -> int:
        # Versions increase monotonically, so the sum changes whenever any version does.
        return sum(lake.table(spec).state().version for spec in specs)

    checkpoint_table = lake.table(checks.CHECK_RESULTS)
    if checkpoint_table.state().marks.get(step_name) == sum_versions():
        log.info("%s: up to date", step_name)
        return
    step()
    checkpoint_table.mark({step_name: sum_versions()})
