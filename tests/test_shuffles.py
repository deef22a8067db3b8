"""Check that jobs shuffle only the rows affected by a change and copy the rest without a shuffle."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import NOON, closes, day, make_input_df, price, write_inputs
from tests.measuring import measured
from tidemark.operators import curated, incremental, sieve, staging
from tidemark.plans import curate, stage
from tidemark.queries import loading, staged, streams
from tidemark.schemas import ASSET_DAY_KEY
from tidemark.sources.lake import MART_VOLATILITY, RAW_PRICES

LATER = NOON + timedelta(days=1)
RESTATEMENT_METADATA = {"_ingested_at": LATER, "_batch_id": "b2"}
PRICE_HISTORY = [
    row for asset in range(100) for row in closes(f"a{asset}", range(100, 150))
]


def test_small_corrections_do_not_shuffle_entire_monthly_partitions(spark, lake):
    def run_incremental_refresh():
        stage.catch_up(lake, NOON)
        curate.refresh_incremental(lake, NOON)

    lake.table(RAW_PRICES).append(
        make_input_df(spark, "raw_prices", [*PRICE_HISTORY, price("a1", day(-9))])
    )
    run_incremental_refresh()
    corrections = [
        price("a1", day(3), **RESTATEMENT_METADATA),
        price("a2", day(40), **RESTATEMENT_METADATA),
        price("new", day(45)),
    ]
    lake.table(RAW_PRICES).append(make_input_df(spark, "raw_prices", corrections))
    with measured(spark) as metrics:
        run_incremental_refresh()
    assert sum(metrics.shuffled) < len(PRICE_HISTORY) / 2
    rebuilt_df = curated.volatility_mart(
        staging.stage_prices(lake.read(RAW_PRICES)), lake.staged_sentiment()
    )
    assert_same_rows(lake.read(MART_VOLATILITY), rebuilt_df)


@pytest.mark.parametrize("slots", [1, sieve.SLOTS])
def test_anti_join_is_exact_despite_hash_collisions(spark, monkeypatch, slots):
    monkeypatch.setattr(sieve, "SLOTS", slots)
    null_key_rows = [price(None, day(2)), price("a0", None)]
    df = make_input_df(spark, "raw_prices", 2 * [*PRICE_HISTORY[:150], *null_key_rows])
    keys_df = make_input_df(
        spark,
        "raw_prices",
        [price("a0", day(1)), price("a0", day(5)), price("a1", day(9)), *null_key_rows],
    )
    assert_same_rows(
        sieve.anti_join(df, keys_df),
        df.join(keys_df, list(ASSET_DAY_KEY), "left_anti").select(df.columns),
    )


def test_find_changed_keys_detects_swapped_values_moved_nulls_inserts_and_deletes(
    spark,
):
    source_rows = [
        *closes("swap", [1, 2, 3]),
        price("null", open=1.0),
        price("added"),
        price("same"),
    ]
    target_rows = [
        *closes("swap", [2, 1, 3]),
        price("null", high=1.0),
        price("removed"),
        price("same"),
    ]
    changed_df = incremental.find_changed_keys(
        make_input_df(spark, "raw_prices", source_rows),
        make_input_df(spark, "raw_prices", target_rows),
    )
    assert_same_rows(
        changed_df,
        [
            ("swap", day(1)),
            *((asset, day(0)) for asset in ("swap", "null", "added", "removed")),
        ],
    )


def count_table_sized_stages(row_counts: list[int]) -> int:
    return sum(count >= len(PRICE_HISTORY) / 2 for count in row_counts)


def test_batch_recovery_shuffles_full_tables_only_for_build_and_fault_detection(
    scattered, tmp_path
):
    folder = write_inputs(
        tmp_path,
        raw_prices=PRICE_HISTORY
        + closes("a1", range(200, 220, 2), **RESTATEMENT_METADATA),
    )
    with measured(scattered) as metrics:
        repaired_df = staged.faulty_batch_recovery(scattered, folder)
        assert_matches_sql(repaired_df, "faulty_batch_recovery", folder)
    assert repaired_df.filter("withdrawn_batch_id = 'b2'").count() == 10
    full_table_shuffles = [
        "staging",
        "fact",
        "wide fact",
        "offers",
        "their order",
        "ratios",
    ]
    assert sum(count >= len(PRICE_HISTORY) for count in metrics.shuffled) == len(
        full_table_shuffles
    )
    assert count_table_sized_stages(metrics.shuffled) == len(
        [*full_table_shuffles, "keys of the repaired month, for the dimension"]
    )


def test_raw_load_and_export_do_not_shuffle(spark, tmp_path):
    folder = write_inputs(
        tmp_path,
        raw_prices=[*PRICE_HISTORY, price(_ingested_at=NOON + timedelta(days=70))],
    )
    with measured(spark) as metrics:
        assert_matches_sql(
            loading.export_raw_csv(spark, folder), "export_raw_csv", folder
        )
    assert sum(metrics.shuffled) == 0
