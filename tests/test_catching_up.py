"""Incremental refreshes after merges and rollbacks match a full rebuild and propagate to external readers."""

from __future__ import annotations

import uuid
from datetime import timedelta

import duckdb
import pytest

from tests.compare import assert_same_rows
from tests.made_up import NOON, closes, day, make_input_df, make_sentiment_row, price
from tests.stopping import stopped_before_publishing
from tidemark import schemas
from tidemark.operators import curated, staging
from tidemark.plans import curate, publish, recovery, stage
from tidemark.sources.lake import (
    ASSET_FEATURES,
    DIM_ASSET,
    FACT_MARKET_DAILY,
    RAW_PRICES,
    RAW_SENTIMENT,
)

LATER = NOON + timedelta(days=1)
RESTATEMENT_METADATA = {"_ingested_at": LATER, "_batch_id": "b2"}


def ingest_and_stage(lake, price_rows=(), sentiment_rows=()):
    lake.table(RAW_PRICES).append(make_input_df(lake.spark, "raw_prices", price_rows))
    lake.table(RAW_SENTIMENT).append(
        make_input_df(lake.spark, "raw_sentiment", sentiment_rows)
    )
    stage.catch_up(lake, NOON)


def assert_matches_full_rebuild(lake):
    prices_df = staging.stage_prices(
        stage.exclude_rolled_back_batches(lake, lake.read(RAW_PRICES))
    )
    expected = curated.wide_fact(
        prices_df, staging.stage_sentiment(lake.read(RAW_SENTIMENT))
    ).toArrow()
    assert_same_rows(lake.read(ASSET_FEATURES), expected)
    assert_same_rows(
        lake.read(FACT_MARKET_DAILY).drop("_updated_at"),
        expected.select(schemas.DAILY_FACT.names),
    )
    assert_same_rows(
        lake.read(DIM_ASSET).drop("_updated_at"),
        curated.current_assets(curated.label_spans(prices_df)),
    )


def test_incremental_refresh_handles_restatements_gaps_renames_late_sentiment_and_rollback(
    lake,
):
    history = (
        closes("abc", range(1, 100))
        + closes("gap", [1, 2])
        + closes("gap", [3], first=200)
        + closes("idle", [4])
    )
    lake.table(ASSET_FEATURES).create()
    ingest_and_stage(
        lake, history, [make_sentiment_row(day(0)), make_sentiment_row(day(40))]
    )
    curate.refresh_incremental(lake, NOON)
    restated = [
        price("abc", day(58), 5.0),
        price("abc", day(98), 99.0, symbol="NEW"),
        price("gap", day(150), 9.0),
    ]
    restated += [price("new", day(400)), price("idle", day(70), name="Renamed")]
    ingest_and_stage(
        lake,
        [row | RESTATEMENT_METADATA for row in restated],
        [
            make_sentiment_row(day(0), 10, **RESTATEMENT_METADATA),
            make_sentiment_row(day(58)),
        ],
    )
    curate.refresh_incremental(lake, LATER)
    assert_matches_full_rebuild(lake)
    assert lake.read(FACT_MARKET_DAILY).filter(f"_updated_at = '{LATER}'").count() < 12
    stage.roll_back_batch(lake, "b2", LATER)
    curate.refresh_incremental(lake, LATER)
    assert_matches_full_rebuild(lake)


def test_feature_refresh_after_rollback_matches_full_rebuild(lake):
    history = closes("abc", range(1, 40)) + closes("abc", range(1, 50), first=45)
    ingest_and_stage(
        lake,
        [
            *history,
            *(
                price(when=day(offset), close=500.0, **RESTATEMENT_METADATA)
                for offset in (3, 42, 120)
            ),
        ],
    )
    curate.build_features(lake, lake.staged_prices(), lake.staged_sentiment())
    stage.roll_back_batch(lake, "b2", LATER)
    for expected_count in (2 * 31, 0):
        affected_df = curate.refresh_features(
            lake, lake.staged_prices, lake.staged_sentiment(), LATER + timedelta(days=9)
        )
        assert affected_df.count() == expected_count
    assert_same_rows(
        lake.read(ASSET_FEATURES),
        curated.wide_fact(lake.staged_prices(), lake.staged_sentiment()),
    )


def test_recovery_detects_wrong_currency_batch_and_resumes_after_interruption(lake):
    correct_closes = range(100, 140)
    euro_batch = closes(
        "abc", [0.9 * close for close in correct_closes[:10]], **RESTATEMENT_METADATA
    ) + [price(when=day(50), **RESTATEMENT_METADATA)]
    revised_batch = closes(
        "abc",
        [1.01 * close for close in correct_closes[20:]],
        first=20,
        _ingested_at=LATER,
        _batch_id="b3",
    )
    undersized_batch = closes(
        "abc",
        [100 * close for close in correct_closes[10:19]],
        first=10,
        _ingested_at=LATER,
        _batch_id="b4",
    )
    lake.table(ASSET_FEATURES).create()
    ingest_and_stage(
        lake,
        closes("abc", correct_closes) + euro_batch + revised_batch + undersized_batch,
    )
    curate.refresh_incremental(lake, NOON)
    with stopped_before_publishing(lake, FACT_MARKET_DAILY.name):
        recovery.roll_back_faulty_batches(lake, LATER)
    change_counts_df = (
        recovery.roll_back_faulty_batches(lake, LATER)
        .groupBy("withdrawn_batch_id", "action", "shift")
        .count()
    )
    assert_same_rows(
        change_counts_df, [("b2", "RESTORED", 0.9, 10), ("b2", "REMOVED", 0.9, 1)]
    )
    assert lake.read(RAW_PRICES).count() == 80
    assert_matches_full_rebuild(lake)


def test_published_files_and_catalog_tables_match_current_rows(spark, lake, tmp_path):
    target = publish.Publication(
        str(tmp_path / "open data"), f"test_{uuid.uuid4().hex}"
    )

    def publish_and_assert_closes(*expected_closes):
        curate.refresh_incremental(lake, NOON)
        publish.publish(lake, target)
        for name in ("stg_prices", "fact_market_daily", "mart_volatility"):
            with duckdb.connect() as conn:
                parquet_rows = conn.sql(
                    f"SELECT close FROM '{target.location}/{name}/**/*.parquet'"
                ).fetchall()
            assert sorted(parquet_rows) == [(close,) for close in expected_closes]
            assert_same_rows(
                spark.sql(f"SELECT close FROM {target.database}.{name}"), parquet_rows
            )
        assert spark.table(f"{target.database}.dim_asset").count() == 1

    ingest_and_stage(lake, [price(), price(when=day(40), close=2.0)])
    publish_and_assert_closes(1, 2)
    january_files = set(tmp_path.glob("open data/stg_prices/month=2025-01/*"))
    ingest_and_stage(
        lake,
        [
            price(when=day(offset), close=float(offset), **RESTATEMENT_METADATA)
            for offset in (40, 80)
        ],
    )
    with stopped_before_publishing(lake, publish.PROGRESS_DIR):
        publish.publish(lake, target)
    publish_and_assert_closes(1, 40, 80)
    assert january_files and january_files == set(
        tmp_path.glob("open data/stg_prices/month=2025-01/*")
    )
    stage.roll_back_batch(lake, "b2", LATER)
    publish_and_assert_closes(1, 2)


def test_publish_refuses_to_overwrite_unmanaged_directory(lake, tmp_path):
    (tmp_path / "theirs" / "stg_prices").mkdir(parents=True)
    (tmp_path / "theirs" / "stg_prices" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        publish.publish(
            lake,
            publish.Publication(str(tmp_path / "theirs"), f"test_{uuid.uuid4().hex}"),
        )
    assert (tmp_path / "theirs" / "stg_prices" / "notes.txt").read_text() == "keep"


def test_registered_mart_view_reflects_fact_merge(lake):
    lake = lake.with_settings({})
    ingest_and_stage(lake, closes("abc", [1, 2]))
    curate.build_models(lake, NOON)
    lake.register_views()
    curate.merge_fact(
        lake,
        make_input_df(lake.spark, "raw_prices", closes("abc", [1, 2, 3])),
        lake.staged_sentiment(),
        LATER,
    )
    assert lake.spark.sql("SELECT * FROM mart_volatility").count() == 3
