from __future__ import annotations

import numpy as np
import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import (
    make_timestamp,
    closes,
    day,
    generate_dirty_market_data,
    make_trade_row,
    write_inputs,
)
from tidemark.analytics import correlation, identity, intraday
from tidemark.queries import defaults
from tidemark.queries.market_data import MarketData
from tidemark.session import with_settings


@pytest.fixture(scope="module")
def crowded_folder(tmp_path_factory):
    """Write sector-correlated prices with missing days, identical series, and series that are constant on most or all overlapping days."""
    rng = np.random.default_rng(5)
    sector_returns = rng.normal(0, 0.02, (40, 60))
    rows = []
    for i in range(330):
        price_series = np.exp(
            np.cumsum(
                sector_returns[i % 40] + rng.normal(0, rng.uniform(0.005, 0.025), 60)
            )
        )
        rows += [
            row
            for row in closes(f"a{i}", price_series, name=f"name {i // 3}")
            if rng.random() > 0.1
        ]
        if i < 6:
            rows += closes(f"twin{i}", np.exp(np.cumsum(sector_returns[0])))
            rows += closes(f"flat{i}", [1.0] * 70 + [1.0 + i] * 5)
            rows += closes(
                f"doubling{i}", [2.0**power for power in range(65)] + [1.0] * i
            )
            rows += closes(f"spiky{i}", [*np.exp(rng.normal(0, 1e-7, 70)), 100.0])
    return write_inputs(tmp_path_factory.mktemp("crowded"), raw_prices=rows)


@pytest.mark.parametrize("block_size", [60, 300, 1000])
def test_correlations_are_independent_of_block_size(spark, crowded_folder, block_size):
    prices_df = MarketData(spark, crowded_folder).closes()
    block_sizes = (block_size, block_size)
    correlated_df = correlation.find_most_correlated(
        prices_df, defaults.QUARTER, block_sizes=block_sizes
    )
    assert_matches_sql(correlated_df, "correlated_assets", crowded_folder)
    clusters_df = correlation.find_correlation_clusters(
        prices_df, defaults.QUARTER, block_sizes=block_sizes
    )
    assert_matches_sql(clusters_df, "correlation_clusters", crowded_folder)


def test_correlations_support_single_asset_blocks(spark, messy_folder):
    prices_df = MarketData(spark, messy_folder).closes()
    correlated_df = correlation.find_most_correlated(
        prices_df, defaults.QUARTER, block_sizes=(1, 1)
    )
    assert_matches_sql(correlated_df, "correlated_assets", messy_folder)
    clusters_df = correlation.find_correlation_clusters(
        prices_df, defaults.QUARTER, block_sizes=(1, 1)
    )
    assert_matches_sql(clusters_df, "correlation_clusters", messy_folder)


def test_prunes_tiles_for_blocks_with_disjoint_date_ranges(spark, tmp_path):
    rng = np.random.default_rng(6)
    rows = [
        row
        for n in range(16)
        for row in closes(f"a{n}", np.exp(rng.normal(0, 0.02, 40)), first=45 * (n % 2))
    ]
    folder = write_inputs(tmp_path, raw_prices=rows)
    prices_df = MarketData(spark, folder).closes()
    tiles_df = correlation.assign_tiles(
        correlation.build_return_series(prices_df, defaults.QUARTER),
        defaults.QUARTER.min_days,
        (4, 4),
    )
    assert_same_rows(
        tiles_df.select("block", "other").distinct(),
        [(a, b) for a in range(4) for b in (a, a ^ 1)],
    )
    correlated_df = correlation.find_most_correlated(
        prices_df, defaults.QUARTER, block_sizes=(4, 4)
    )
    assert_matches_sql(correlated_df, "correlated_assets", folder)


def test_rename_chain_across_partitions_resolves_to_one_identity(scattered, tmp_path):
    rows = []
    for i in range(40):
        asset_id = f"id{i * 7 % 40}"
        rows += closes(asset_id, [1], name=f"Name {i}")
        rows += closes(asset_id, [1], 1 + i % 9, name=f"NAME {i + 1}")
    folder = write_inputs(
        tmp_path,
        raw_prices=rows + closes("blank", [1], name="") + closes("void", [1], name=" "),
    )
    groups_df = identity.resolve_asset_identities(
        MarketData(scattered, folder).prices()
    )
    assert_matches_sql(groups_df, "asset_identity_groups", folder)


@pytest.mark.parametrize("tasks", [1, 7, 40])
def test_realized_volatility_is_independent_of_partitioning(scattered, tmp_path, tasks):
    burst_trades = [
        make_trade_row(20_000 + i, make_timestamp(day(18)), 1.0 + i % 7)
        for i in range(1500)
    ]
    folder = write_inputs(
        tmp_path, trade_ticks=generate_dirty_market_data()["trade_ticks"] + burst_trades
    )
    session = with_settings(scattered, {"spark.sql.shuffle.partitions": str(tasks)})
    assert_matches_sql(
        intraday.realized_volatility(MarketData(session, folder).ticks()),
        "realized_volatility",
        folder,
    )
