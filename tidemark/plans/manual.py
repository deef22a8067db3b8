"""One-off load that populates every layer from the manual backfills without cleaning the data."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Row

from tidemark.operators import curated
from tidemark.operators.ingest import BACKFILL
from tidemark.plans import curate, layers, loads, stage
from tidemark.plans.reports import log_rows
from tidemark.serving import summaries
from tidemark.session import run_concurrently
from tidemark.sources.inputs import Inputs
from tidemark.sources.lake import STG_PRICES, STG_SENTIMENT, Lake


@dataclass(frozen=True)
class ManualLoadResult:
    """Summary of a manual load: the row count and status of every object, and the latest mart rows."""

    layer_counts: list[Row]
    latest_rows: list[Row]


def run_manual_load(lake: Lake, inputs: Inputs, now: datetime) -> ManualLoadResult:
    """Backfill both feeds, stage without cleaning, rebuild the dimension and both facts, and verify all layers."""
    layers.set_up(lake)
    run_concurrently(
        lake.spark,
        lambda: loads.backfill_prices(lake, inputs),
        lambda: loads.load_sentiment(lake, inputs, BACKFILL.name),
    )
    stage.refresh_all(lake, now, clean=False)
    prices = lake.read(STG_PRICES)
    sentiment = lake.read(STG_SENTIMENT)
    wide_fact, _, dimension = run_concurrently(
        lake.spark,
        lambda: curate.build_features(lake, prices, sentiment),
        lambda: curate.build_fact(lake, prices, sentiment, now),
        lambda: curate.build_dimension(lake, prices, now, per_label=True),
    )
    # The wide fact table already contains the mart's rolling metrics.
    mart = curated.join_mart_labels(wide_fact.rows, dimension.rows)
    reports = run_concurrently(
        lake.spark,
        lambda: log_rows("layer counts", layers.verify_row_counts(lake)),
        lambda: log_rows("latest mart rows", summaries.get_latest_mart_rows(mart)),
    )
    return ManualLoadResult(*reports)
