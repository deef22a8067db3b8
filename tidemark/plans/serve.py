"""Refresh the dashboard tables in the SERVING layer, one per panel.

The selection is resolved to assets first, so rolling metrics are computed only for the selected assets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tidemark import scratch
from tidemark.operators import curated
from tidemark.serving import dashboard
from tidemark.serving.dashboard import Selection
from tidemark.session import run_concurrently
from tidemark.sources.lake import DIM_ASSET, FACT_MARKET_DAILY, SERVING, Lake

Panels = dict[str, DataFrame]


def refresh_from_curated(lake: Lake, selection: Selection) -> Panels:
    """Refresh the panels from the dimension and fact tables and return them keyed by name."""
    assets = curated.current_assets(lake.read(DIM_ASSET))
    selected_assets = dashboard.get_selected_assets(assets, selection)
    fact = lake.read(FACT_MARKET_DAILY).join(selected_assets, "asset_id", "left_semi")
    return _write_panels(
        lake,
        assets,
        dashboard.apply_selection(curated.mart_view(fact, selected_assets), selection),
    )


def refresh_from_staged(
    lake: Lake, prices: DataFrame, sentiment: DataFrame, selection: Selection
) -> Panels:
    """Refresh the panels directly from staged data when no curated layer has been built."""
    with (
        scratch.temporarily(
            prices.select("asset_id", "symbol", "name", "date", "close")
        ) as close_prices,
        scratch.temporarily(
            curated.current_assets(curated.label_spans(close_prices))
        ) as assets,
    ):
        selected_prices = close_prices.join(
            dashboard.get_selected_assets(assets, selection), "asset_id", "left_semi"
        )
        return _write_panels(
            lake,
            assets,
            curated.volatility_mart(
                selected_prices, sentiment, selection.first, selection.last
            ),
        )


def _write_panels(lake: Lake, assets: DataFrame, selected_rows: DataFrame) -> Panels:
    with scratch.temporarily(selected_rows) as mart:
        latest_rows = dashboard.get_latest_per_symbol(mart)
        panel_builders: dict[str, Callable[[], DataFrame]] = {
            "filter_options": lambda: dashboard.filter_options(assets),
            "headline_figures": lambda: dashboard.headline_figures(latest_rows),
            "price_volatility_series": lambda: dashboard.price_volatility_series(mart),
            "regime_timeline": lambda: dashboard.regime_timeline(mart),
            "sentiment_return_points": lambda: dashboard.get_sentiment_return_points(
                mart
            ),
            "drawdown_ranking": lambda: dashboard.drawdown_ranking(latest_rows),
            "table_view": lambda: dashboard.table_view(mart),
        }
        write_tasks = [
            lambda name=name: lake.publish(SERVING, name, panel_builders[name]()).rows
            for name in panel_builders
        ]
        return dict(
            zip(panel_builders, run_concurrently(lake.spark, *write_tasks), strict=True)
        )
