"""Test that streaming jobs match batch results regardless of micro-batch boundaries or interruptions."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from tests.compare import assert_same_rows
from tests.made_up import (
    NOON,
    make_payload_row,
    make_timestamp,
    closes,
    day,
    to_epoch_seconds,
    make_input_df,
    append_input_file,
    make_sentiment_row,
    price,
    make_trade_row,
    write_inputs,
)
from tests.measuring import measured
from tidemark import schemas
from tidemark.plans import checks
from tidemark.queries.market_data import MarketData
from tidemark.sources.lake import MART_VOLATILITY, RAW_PRICES, RAW_SENTIMENT, STG_PRICES
from tidemark.streaming import (
    landing,
    prices,
    regimes,
    runner,
    sentiment,
    trade_summaries,
    trades,
)
from tidemark.streaming.runner import Pace

RAW_TABLES = {spec.name: spec for spec in (RAW_PRICES, RAW_SENTIMENT)}
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def adapt_raw_job(job):
    return lambda lake, data, pace: job(lake)


def raise_alerts(lake, data, pace):
    trades.raise_drawdown_alerts(lake, data, data.closes(), pace)


def make_table_reader(spec):
    return lambda lake: lake.table(spec).read(bookkeeping=True)


def mart_with_batches(lake):
    batch_ids_df = lake.read(STG_PRICES).select(*schemas.ASSET_DAY_KEY, "_batch_id")
    return lake.read(MART_VOLATILITY).join(batch_ids_df, list(schemas.ASSET_DAY_KEY))


def append_source_rows(lake, input_dir, table_name, rows):
    """Append rows to the input directory and, for RAW tables, to the lake as well."""
    append_input_file(input_dir, table_name, rows)
    if table_name in RAW_TABLES:
        lake.table(RAW_TABLES[table_name]).append(
            make_input_df(lake.spark, table_name, rows)
        )


# Job name -> (job, incremental source tables, result reader, table whose write is interrupted).
JOBS = {
    "stream_ingest_prices": (
        prices.ingest_prices,
        ["price_payloads"],
        make_table_reader(RAW_PRICES),
        "failed_price_answers",
    ),
    "stream_stage_prices": (
        adapt_raw_job(prices.stage_prices),
        ["raw_prices"],
        make_table_reader(STG_PRICES),
        "stg_prices",
    ),
    "stream_ingest_monitor": (
        adapt_raw_job(prices.monitor_ingest),
        ["raw_prices"],
        make_table_reader(prices.INGEST_MONITOR),
        "ingest_monitor",
    ),
    "stream_regime_state": (
        adapt_raw_job(regimes.track_regimes),
        ["raw_prices"],
        regimes.current_regimes,
        "regime_updates",
    ),
    "stream_sentiment_join": (
        adapt_raw_job(sentiment.join_sentiment),
        ["raw_prices", "raw_sentiment"],
        sentiment.current_pairs,
        "sentiment_deliveries",
    ),
    "stream_hourly_bars": (
        trades.build_hourly_bars,
        ["trade_ticks"],
        make_table_reader(trades.HOURLY_BARS),
        "late_trades",
    ),
    "stream_drawdown_alerts": (
        raise_alerts,
        ["trade_ticks"],
        make_table_reader(trades.DRAWDOWN_ALERTS),
        "drawdown_alerts",
    ),
    "stream_trading_sessions": (
        trades.track_sessions,
        ["trade_ticks"],
        trades.current_sessions,
        "trading_stretches",
    ),
    "stream_landing_to_mart": (
        lambda lake, data, pace: landing.landing_to_mart(lake, data),
        ["price_payloads", "sentiment_payloads"],
        mart_with_batches,
        "fact_market_daily",
    ),
}


ASSETS, PERIODS = 200, 40


def generate_large_input(job_name: str) -> tuple[str, list[dict], dict]:
    """Return the job's source table name, one row per asset and day or hour, and one extra mid-history row."""
    asset_periods = [
        (f"a{asset}", period) for asset in range(ASSETS) for period in range(PERIODS)
    ]
    if "trade_ticks" in JOBS[job_name][1]:
        rows = [
            make_trade_row(trade_id, make_timestamp(day(0), hours=hour), asset_id=asset)
            for trade_id, (asset, hour) in enumerate(asset_periods)
        ]
        return (
            "trade_ticks",
            rows,
            make_trade_row(-1, make_timestamp(day(0), hours=20.5), 7.0, asset_id="a0"),
        )
    rows = [
        price(asset, day(offset), _ingested_at=make_timestamp(day(offset), hours=6))
        for asset, offset in asset_periods
    ]
    return (
        "raw_prices",
        rows,
        price("a0", day(20), 7.0, _ingested_at=make_timestamp(day(30), hours=7)),
    )


@pytest.mark.parametrize(
    ("name", "most_read", "most_written"),
    [
        ("stream_stage_prices", 2 * ASSETS + 10, ASSETS + 1),
        ("stream_regime_state", 1, 1),
        ("stream_sentiment_join", 5, 1),
        ("stream_hourly_bars", 2 * ASSETS + 10, ASSETS + 2),
        ("stream_trading_sessions", 2 * ASSETS + 10, ASSETS + 3),
    ],
)
def test_incremental_io_is_bounded_by_affected_partition(
    spark, lake, tmp_path, name, most_read, most_written
):
    data, job, (table_name, history, new_row) = (
        MarketData(spark, write_inputs(tmp_path)),
        JOBS[name][0],
        generate_large_input(name),
    )
    append_source_rows(lake, tmp_path, table_name, history)
    job(lake, data, Pace())
    append_source_rows(lake, tmp_path, table_name, [new_row])
    with measured(spark) as metrics:
        job(lake, data, Pace())
    assert (
        0 < sum(metrics.read) <= most_read and 0 < sum(metrics.written) <= most_written
    )


def test_superseded_and_duplicate_records_do_not_rewrite_files(spark, lake, tmp_path):
    append_source_rows(lake, tmp_path, "raw_prices", [price(close=2.0)])
    prices.stage_prices(lake)
    files_before = lake.read(STG_PRICES).inputFiles()
    append_source_rows(
        lake, tmp_path, "raw_prices", [price(close=1.0), price(close=2.0)]
    )
    prices.stage_prices(lake)
    assert lake.read(STG_PRICES).inputFiles() == files_before


def test_late_sentiment_appends_only_affected_pairs(spark, lake, tmp_path):
    append_source_rows(lake, tmp_path, "raw_prices", closes("abc", range(1, 30)))
    sentiment.join_sentiment(lake)
    append_source_rows(lake, tmp_path, "raw_sentiment", [make_sentiment_row(day(4), 7)])
    sentiment.join_sentiment(lake)
    assert lake.read(sentiment.PRICE_SENTIMENT_PAIRS).count() == 30
    assert_same_rows(
        sentiment.current_pairs(lake).groupBy("fear_greed").count(),
        [(None, 28), (7, 1)],
    )


def test_landed_payload_propagates_through_chained_streams(spark, lake, tmp_path):
    data = MarketData(
        spark,
        write_inputs(
            tmp_path, tracked_assets=[{"asset_id": "abc", "job_name": "daily"}]
        ),
    )
    for index, close in enumerate((100, 110)):
        fetched_at = NOON + timedelta(days=index)
        body = {"prices": [[to_epoch_seconds(fetched_at) * 1000, close]]}
        append_input_file(
            tmp_path,
            "price_payloads",
            [make_payload_row(index, body, fetched_at=fetched_at)],
        )
        prices.ingest_prices(lake, data)
        prices.stage_prices(lake)
        regimes.track_regimes(lake)
    assert_same_rows(
        lake.read(STG_PRICES).select("date", "close"),
        [(day(0), 100.0), (day(1), 110.0)],
    )
    assert_same_rows(
        regimes.current_regimes(lake).select("asset_id", "date", "return_1d"),
        [("abc", day(1), 0.1)],
    )


def test_landing_to_mart_reports_null_closes_but_keeps_them_in_raw(
    spark, lake, tmp_path
):
    payload_rows = [
        make_payload_row(index, {"prices": [[to_epoch_seconds(NOON) * 1000, close]]})
        for index, close in enumerate((5, None))
    ]
    tracked_assets = [{"asset_id": "abc", "job_name": "daily"}]
    input_dir = write_inputs(
        tmp_path, price_payloads=payload_rows, tracked_assets=tracked_assets
    )
    landing.landing_to_mart(lake, MarketData(spark, input_dir))
    assert (
        lake.read(RAW_PRICES).count(),
        lake.read(MART_VOLATILITY).first().close,
    ) == (2, 5)
    check_results_df = lake.read(checks.CHECK_RESULTS).select(
        "suite", "observed", "passed"
    )
    assert_same_rows(
        check_results_df,
        [("raw_prices load gate", 1.0, False), ("raw_sentiment load gate", 0.0, True)],
    )


def test_only_changed_assets_are_published(spark, lake, tmp_path):
    append_source_rows(
        lake,
        tmp_path,
        "raw_prices",
        closes("abc", range(1, 50)) + closes("xyz", range(1, 50)),
    )
    regimes.track_regimes(lake)
    overrides = {"_ingested_at": NOON + timedelta(days=1)}
    append_source_rows(
        lake,
        tmp_path,
        "raw_prices",
        [
            price("abc", day(40), 900.0, **overrides),
            price("xyz", day(3), 900.0, **overrides),
        ],
    )
    regimes.track_regimes(lake)
    published_df = lake.read(regimes.REGIME_UPDATES).select("micro_batch", "asset_id")
    assert_same_rows(published_df, [(0, "abc"), (0, "xyz"), (1, "abc")])


def test_skewed_asset_day_trades_are_distributed_across_partitions(scattered):
    skewed_key_columns = {
        "asset_id": F.when(F.col("trade_id") < 8000, "hot").otherwise("other"),
        "date": F.lit(day(0)),
    }
    ticks_df = (
        scattered.range(9000)
        .toDF("trade_id")
        .withColumns({**skewed_key_columns, "price": F.lit(1.0)})
    )
    breached_days_df = ticks_df.groupBy(*schemas.ASSET_DAY_KEY).agg(
        (2 * F.max("price")).alias("peak")
    )
    partition_counts = dict(
        trade_summaries.find_breaching_trades(ticks_df, breached_days_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(partition_counts.values()) == 9000
        and max(partition_counts.values()) < 9000 / 3
    )


def test_late_trade_merges_sessions_across_midnight(spark, lake, tmp_path):
    session_start = make_timestamp(day(1), minutes=-20)
    session_end = make_timestamp(day(1), minutes=40)
    data = MarketData(
        spark,
        write_inputs(
            tmp_path,
            trade_ticks=[
                make_trade_row(1, session_start),
                make_trade_row(2, session_end),
            ],
        ),
    )
    trades.track_sessions(lake, data)
    assert trades.current_sessions(lake).count() == 2
    append_input_file(
        tmp_path,
        "trade_ticks",
        [
            make_trade_row(3, make_timestamp(day(1), minutes=10)),
            make_trade_row(2, session_end),
        ],
    )
    trades.track_sessions(lake, data)
    assert_same_rows(
        trades.current_sessions(lake), [("abc", session_start, session_end, 3, 3.0)]
    )


def test_trade_past_allowed_lateness_is_quarantined_once_and_excluded_from_prices(
    spark, lake, tmp_path
):
    late_trade = make_trade_row(
        1, NOON, received_at=NOON + timedelta(hours=1, microseconds=1)
    )
    data = MarketData(spark, write_inputs(tmp_path, trade_ticks=[late_trade]))
    append_input_file(tmp_path, "trade_ticks", [late_trade, late_trade])
    trades.build_hourly_bars(lake, data, ONE_FILE_PER_BATCH)
    assert lake.read(trades.LATE_TRADES).select("trade_id").collect() == [(1,)]
    assert_same_rows(
        lake.read(trades.HOURLY_BARS),
        [("abc", NOON, None, None, None, None, None, 0, 1)],
    )


def test_checkpoint_loss_does_not_drop_or_duplicate_trades(
    spark, lake, tmp_path, monkeypatch
):
    data = MarketData(
        spark, write_inputs(tmp_path, trade_ticks=[make_trade_row(1, NOON)])
    )
    trades.track_sessions(lake, data)
    append_input_file(tmp_path, "trade_ticks", [make_trade_row(2, NOON)])
    monkeypatch.setattr(runner, "CHECKPOINT_AREA", "_new_streams")
    trades.track_sessions(lake, data)
    assert_same_rows(trades.current_sessions(lake), [("abc", NOON, NOON, 2, 2.0)])


def test_running_stream_processes_new_rows(spark, lake, tmp_path):
    def wait_for_rows(expected_count):
        deadline = time.monotonic() + 120
        while lake.read(STG_PRICES).count() < expected_count:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    append_source_rows(lake, tmp_path, "raw_prices", [price()])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            prices.stage_prices, lake, Pace(every=timedelta(milliseconds=200))
        )
        try:
            wait_for_rows(1)
            append_source_rows(lake, tmp_path, "raw_prices", [price("xyz")])
            wait_for_rows(2)
        finally:
            for query in spark.streams.active:
                if lake.root in query.name:
                    query.stop()
