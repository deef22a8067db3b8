"""Tests for job side effects, idempotency and recovery after interruption."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, run_named_sql
from tests.made_up import (
    NOON,
    START_DATE,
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
from tests.stopping import stopped_before_publishing
from tidemark import schemas
from tidemark.operators import curated, deliveries, staging
from tidemark.operators.upsert import DuplicateKeyError
from tidemark.plans import (
    checks,
    csv_run,
    curate,
    daily,
    layers,
    loads,
    manual,
    serve,
    stage,
)
from tidemark.quality.verdict import QualityError
from tidemark.queries import defaults
from tidemark.queries.market_data import MarketData
from tidemark.serving.dashboard import Selection
from tidemark.sources import csv_files
from tidemark.sources.lake import (
    ASSET_FEATURES,
    DIM_ASSET,
    FACT_MARKET_DAILY,
    MART_VOLATILITY,
    RAW_PRICES,
    RAW_SENTIMENT,
    STG_PRICES,
)

LATER = NOON + timedelta(days=1)
TRACKED_ASSETS = [{"asset_id": "abc", "job_name": "daily"}]


@pytest.fixture
def messy(spark, lake, messy_folder):
    """Return the messy input dataset after importing its RAW tables into the lake."""
    data = MarketData(spark, messy_folder)
    layers.set_up(lake)
    layers.import_history(lake, data)
    return data


def read_lake_object(lake, name):
    return lake.read(next(spec for spec in lake.objects() if spec.name == name))


def make_single_price_body(close):
    return {"prices": [[to_epoch_seconds(NOON) * 1000, close]]}


def test_price_load_ingests_each_response_exactly_once_after_interruption(
    spark, lake, tmp_path
):
    payloads = [
        make_payload_row(1, make_single_price_body(1)),
        make_payload_row(2, "busy", http_status=429),
    ]
    data = MarketData(
        spark,
        write_inputs(
            tmp_path, price_payloads=payloads, tracked_assets=TRACKED_ASSETS * 2
        ),
    )
    with stopped_before_publishing(lake, RAW_PRICES.name):
        loads.load_prices(lake, data)
    assert loads.load_prices(lake, data).appended.row_count == 1
    append_input_file(
        tmp_path, "price_payloads", [make_payload_row(0, make_single_price_body(None))]
    )
    assert loads.load_prices(lake, data).appended.row_count == 1
    assert_same_rows(lake.read(RAW_PRICES).select("close"), [(1.0,), (None,)])
    assert_same_rows(
        lake.read(loads.FAILED_PRICE_RESPONSES).select("body", "reason"),
        [("busy", "HTTP_ERROR")],
    )
    assert not checks.run_load_gate(lake, RAW_PRICES, NOON + timedelta(hours=2)).passed
    assert checks.run_load_gate(lake, RAW_PRICES, NOON + timedelta(hours=3)).passed


def test_trade_bars_are_appended_once_without_labels(spark, lake, messy_folder):
    for _ in range(2):
        bars_df = loads.load_trade_bars(lake, MarketData(spark, messy_folder).ticks())
    appended_counts_df = (
        lake.read(RAW_PRICES).groupBy("symbol", "name", "market_cap", "_source").count()
    )
    assert_same_rows(
        appended_counts_df, [(None, None, None, "trade_feed", bars_df.count())]
    )


@pytest.mark.parametrize(
    ("minutes", "bar"),
    [(30, (10.0, 50.0, 10.0, 11.0, 71.0)), (90, (10.0, 11.0, 2.0, 2.0, 23.0))],
)
def test_late_arriving_trade_updates_bar_in_raw_and_staging(spark, lake, minutes, bar):
    initial_trades = [
        make_trade_row(1, NOON, 10.0),
        make_trade_row(
            2, NOON + timedelta(hours=1), 11.0, received_at=NOON + timedelta(hours=2)
        ),
    ]
    late_trade = make_trade_row(3, NOON + timedelta(minutes=minutes), bar[-1] - 21)
    for ticks in (
        initial_trades,
        [*initial_trades, late_trade],
        [*initial_trades, late_trade],
    ):
        loads.load_trade_bars(lake, make_input_df(spark, "trade_ticks", ticks))
    assert lake.read(RAW_PRICES).count() == 2
    assert_same_rows(
        stage.refresh_prices(lake, NOON).rows.select(
            "open", "high", "low", "close", "volume"
        ),
        [bar],
    )


def test_backfill_report_is_unchanged_after_interruption_and_rerun(
    spark, lake, tmp_path
):
    payloads = [
        make_payload_row(1, make_single_price_body(1), job_name="manual"),
        make_payload_row(2, "busy", job_name="manual", asset_id="xyz"),
    ]
    tracked_assets = [{"asset_id": "abc", "job_name": "manual"}, *TRACKED_ASSETS]
    payloads.append(make_payload_row(3, make_single_price_body(2)))
    data = MarketData(
        spark,
        write_inputs(tmp_path, price_payloads=payloads, tracked_assets=tracked_assets),
    )
    loads.load_prices(lake, data)
    with stopped_before_publishing(lake, "backfill_report"):
        loads.backfill_prices(lake, data)
    for _ in range(2):
        assert loads.backfill_prices(lake, data).appended.row_count == 0
        assert_same_rows(
            read_lake_object(lake, "backfill_report"), [("abc", 1, 0), ("xyz", 0, 1)]
        )


def test_imported_history_is_independent_of_source_files_and_fully_staged(
    spark, lake, tmp_path
):
    layers.import_history(
        lake, MarketData(spark, write_inputs(tmp_path / "inputs", raw_prices=[price()]))
    )
    stage.merge_pending_loads(lake, NOON)
    append_input_file(tmp_path / "inputs", "raw_prices", [price("landed afterwards")])
    assert all(lake.root in file for file in lake.read(RAW_PRICES).inputFiles())
    assert (
        spark.read.parquet(lake.table(RAW_PRICES).path).count()
        == lake.read(RAW_PRICES).count()
        == 1
    )
    assert (
        stage.merge_pending_loads(lake, NOON) == []
        and lake.read(STG_PRICES).count() == 1
    )


def test_quality_gates_detect_stale_feed(spark, lake):
    lake.table(RAW_PRICES).append(make_input_df(spark, "raw_prices", [price()]))
    findings = checks.run_quality_gates(lake, NOON + timedelta(days=50)).findings
    assert any(
        finding.observed == 50 * 24 and not finding.passed for finding in findings
    )


def test_daily_pipeline_recovers_from_interruption_at_every_layer(lake, messy):
    for table in (RAW_SENTIMENT, STG_PRICES, FACT_MARKET_DAILY):
        with stopped_before_publishing(lake, table.name):
            daily.daily_run(lake, messy, defaults.NEXT_RUN)
    staged_files = lake.read(STG_PRICES).inputFiles()
    for _ in range(2):
        suite_results = daily.daily_run(lake, messy, defaults.NEXT_RUN)
    assert lake.read(STG_PRICES).inputFiles() == staged_files
    assert lake.read(RAW_PRICES).count() == messy.raw_prices().count() + len(
        run_named_sql("ingest_prices", messy.folder)
    )
    assert_matches_sql(lake.read(MART_VOLATILITY), "daily_run", messy.folder)
    assert [len(result.findings) for result in suite_results] == [1, 1, 5, 26]
    assert (
        lake.read(checks.CHECK_RESULTS).filter("suite = 'data tests'").count() == 2 * 26
    )


def test_enforced_gate_failure_blocks_downstream_layers_and_is_recorded(
    spark, lake, tmp_path
):
    payloads = [
        make_payload_row(1, make_single_price_body(None)),
        make_payload_row(2, make_single_price_body(5)),
    ]
    data = MarketData(
        spark,
        write_inputs(tmp_path, price_payloads=payloads, tracked_assets=TRACKED_ASSETS),
    )
    with pytest.raises(QualityError, match="raw_prices load gate failed"):
        daily.daily_run(lake, data, NOON, enforce=True)
    assert (lake.read(RAW_PRICES).count(), lake.read(STG_PRICES).count()) == (2, 0)
    assert lake.read(checks.CHECK_RESULTS).filter(~F.col("passed")).count() == 1


def test_manual_load_populates_and_verifies_every_layer(lake, messy):
    report = manual.run_manual_load(lake, messy, NOON)
    assert [row.status for row in report.layer_counts] == ["OK"] * 7
    assert [row.position for row in report.latest_rows] == [1, 2, 3, 4, 5]
    point_count, failure_count = (
        read_lake_object(lake, "backfill_report")
        .agg(F.sum("points"), F.sum("failed_answers"))
        .first()
    )
    assert (
        point_count == len(run_named_sql("backfill_prices", messy.folder))
        and failure_count > 0
    )


def test_csv_pipeline_writes_files_tables_and_reports(spark, lake, messy, tmp_path):
    csv_files.write_lines(messy.read("price_csv_lines"), f"{tmp_path}/prices")
    csv_files.write_csv(messy.raw_sentiment(), f"{tmp_path}/sentiment")
    result = csv_run.run_csv_pipeline(
        lake, f"{tmp_path}/prices", f"{tmp_path}/sentiment", f"{tmp_path}/out", NOON
    )
    exported_df = csv_files.read_csv(
        spark, f"{tmp_path}/out/asset_features", schemas.WIDE_FACT
    )
    assert_matches_sql(exported_df, "csv_batch_run", messy.folder)
    staged_count = lake.read(STG_PRICES).count()
    assert (
        result.row_counts["stg_prices"]
        == sum(row.row_count for row in result.regime_counts)
        == staged_count
    )
    assert (
        read_lake_object(lake, "rows_per_symbol").agg(F.sum("row_count")).first()[0]
        == staged_count
    )
    assert len(result.latest_rows) == 10
    assert "abc,too,few" in [
        row.line for row in read_lake_object(lake, "malformed_price_lines").collect()
    ]


def test_csv_pipeline_from_raw_can_be_rerun_after_interruption(
    spark, lake, messy, tmp_path
):
    with stopped_before_publishing(lake, ASSET_FEATURES.name):
        csv_run.run_csv_pipeline_from_raw(lake, f"{tmp_path}/out", NOON)
    result = csv_run.run_csv_pipeline_from_raw(lake, f"{tmp_path}/out", NOON)
    exported_df = csv_files.format_for_export(messy.raw_prices()).toDF(
        *schemas.RAW_PRICES.names
    )
    expected_df = curated.wide_fact(
        staging.stage_prices(exported_df), messy.sentiment()
    )
    assert result.row_counts["raw_prices"] == exported_df.count()
    assert_same_rows(
        csv_files.read_csv(spark, f"{tmp_path}/out/asset_features", schemas.WIDE_FACT),
        expected_df,
    )
    assert_same_rows(lake.read(ASSET_FEATURES), expected_df)
    headers = {
        file.read_text().partition("\n")[0]
        for file in tmp_path.glob("out/raw_prices/*.csv")
    }
    assert headers == {",".join(schemas.RAW_PRICES.names).upper()}


def test_audit_reconciles_row_counts_and_quarantines_rejected_rows(lake, messy):
    counts = dict(
        stage.audit_raw_prices(lake).groupBy("outcome").sum("row_count").collect()
    )
    assert sum(counts.values()) == messy.raw_prices().count()
    assert counts.pop("KEPT") == messy.closes().count() and counts.pop("SUPERSEDED")
    assert (
        dict(lake.read(stage.REJECTED_PRICES).groupBy("reason").count().collect())
        == counts
    )


def test_merge_pending_loads_resumes_from_first_unfinished_load_and_detects_new_rows(
    spark, lake, messy
):
    with stopped_before_publishing(lake, STG_PRICES.name, after=2):
        stage.merge_pending_loads(lake, NOON)
    assert stage.merge_pending_loads(lake, NOON) == [
        "2025-01",
        "2025-02",
        "2025-03",
        "2025-04",
    ]
    assert stage.merge_pending_loads(lake, NOON) == []
    lake.table(RAW_PRICES).append(
        make_input_df(spark, "raw_prices", [price(close=-1.0)])
    )
    assert stage.merge_pending_loads(lake, LATER) == ["2025-01"]
    assert_matches_sql(lake.staged_prices(), "stage_prices", messy.folder)


def test_rolled_back_batch_stays_excluded_across_interruptions_refreshes_and_later_rollbacks(
    lake, messy
):
    stage.refresh_prices(lake, NOON)
    with stopped_before_publishing(lake, STG_PRICES.name):
        stage.roll_back_batch(lake, "b2", NOON)
    stage.roll_back_batch(lake, "b2", NOON)
    stage.roll_back_batch(lake, "b1", NOON)
    expected_df = staging.price_view(
        staging.stage_prices(
            deliveries.exclude_batches(messy.raw_prices(), ["b1", "b2"])
        )
    )
    assert_same_rows(lake.staged_prices(), expected_df)
    stage.refresh_prices(lake, NOON)
    assert_same_rows(lake.staged_prices(), expected_df)
    assert_same_rows(lake.read(RAW_PRICES), messy.raw_prices())


def test_dimension_merge_timestamps_upserted_rows_and_rejects_duplicate_keys(
    spark, lake
):
    def build_label_spans(rows):
        return curated.label_spans(make_input_df(spark, "raw_prices", rows))

    curate.merge_dimension(
        lake, build_label_spans([price("abc", day(5)), price("old")]), NOON
    )
    for _ in range(2):
        curate.merge_dimension(
            lake,
            build_label_spans([price("abc", day(2), symbol=None), price("new")]),
            LATER,
        )
    with pytest.raises(DuplicateKeyError, match="abc"):
        curate.merge_dimension(
            lake, build_label_spans([price(), price(symbol="OTHER")]), LATER
        )
    assert_same_rows(
        lake.read(DIM_ASSET).drop("name"),
        [
            ("abc", None, day(5), day(2), LATER),
            ("old", "ABC", START_DATE, START_DATE, NOON),
            ("new", "ABC", START_DATE, START_DATE, LATER),
        ],
    )


def test_fact_merge_upserts_without_deleting_and_mart_reflects_changes(spark, lake):
    lake.table(RAW_PRICES).append(
        make_input_df(
            spark, "raw_prices", closes("abc", [1, 2]) + closes("xyz", [3], first=40)
        )
    )
    lake.table(RAW_SENTIMENT).append(
        make_input_df(spark, "raw_sentiment", [make_sentiment_row()])
    )
    stage.refresh_all(lake, NOON)
    curate.build_models(lake, NOON)
    empty_sentiment_df = lake.staged_sentiment().limit(0)
    curate.merge_fact(
        lake,
        make_input_df(spark, "raw_prices", closes("abc", [5])),
        empty_sentiment_df,
        LATER,
    )
    with pytest.raises(DuplicateKeyError):
        curate.merge_fact(
            lake,
            make_input_df(spark, "raw_prices", [price(), price()]),
            empty_sentiment_df,
            LATER,
        )
    assert_same_rows(
        lake.read(MART_VOLATILITY).select("close", "fear_greed"),
        [(5.0, None), (2.0, None), (3.0, None)],
    )
    assert lake.read(FACT_MARKET_DAILY).select("_updated_at").orderBy(
        "close"
    ).collect() == [(NOON,), (NOON,), (LATER,)]


@pytest.mark.parametrize(
    "last_build", [defaults.LAST_FEATURE_BUILD, make_timestamp(day(92), hours=7)]
)
def test_feature_refresh_matches_full_rebuild(lake, messy, last_build):
    old_prices_df, old_sentiment_df = (
        deliveries.before(raw_df, last_build) for raw_df in messy.raw_tables().values()
    )
    curate.build_features(
        lake,
        staging.stage_prices(old_prices_df),
        staging.stage_sentiment(old_sentiment_df),
    )
    stage.refresh_all(lake, NOON)
    curate.refresh_features(
        lake, lake.staged_prices, lake.staged_sentiment(), last_build
    )
    assert_matches_sql(lake.read(ASSET_FEATURES), "compute_features", messy.folder)


def test_late_close_affects_next_30_rows_and_revised_sentiment_affects_all_assets(
    spark, lake
):
    history = closes("abc", range(1, 80)) + closes("xyz", range(1, 80))
    lake.table(RAW_PRICES).append(make_input_df(spark, "raw_prices", history))
    stage.refresh_all(lake, NOON)
    curate.build_features(lake, lake.staged_prices(), lake.staged_sentiment())
    lake.table(RAW_PRICES).append(
        make_input_df(
            spark, "raw_prices", [price(when=day(10), close=99.0, _ingested_at=LATER)]
        )
    )
    lake.table(RAW_SENTIMENT).append(
        make_input_df(
            spark, "raw_sentiment", [make_sentiment_row(day(70), _ingested_at=LATER)]
        )
    )
    stage.refresh_all(lake, LATER)
    affected_df = curate.refresh_features(
        lake, lake.staged_prices, lake.staged_sentiment(), LATER
    )
    expected = [("abc", day(offset)) for offset in (*range(10, 41), 70)] + [
        ("xyz", day(70))
    ]
    assert_same_rows(affected_df.select("asset_id", "date"), expected)
    assert_same_rows(
        lake.read(ASSET_FEATURES),
        curated.wide_fact(lake.staged_prices(), lake.staged_sentiment()),
    )


def test_dashboard_materializes_all_panels_for_selection(lake, messy):
    stage.refresh_all(lake, NOON)
    curate.build_models(lake, NOON)
    panels = serve.refresh_from_curated(lake, Selection(["S1", "S4"], day(50), day(55)))
    filtered_mart_df = messy.mart().filter(
        F.col("symbol").isin("S1", "S4") & F.col("date").between(day(50), day(55))
    )
    assert {spec.name for spec in lake.objects() if spec.layer == "SERVING"} == set(
        panels
    )
    for name in ("price_volatility_series", "regime_timeline", "table_view"):
        panel_df = panels[name].drop("position")
        assert_same_rows(panel_df, filtered_mart_df.select(panel_df.columns))
    assert panels["headline_figures"].first().top_symbol == "S1"
    assert sorted(row.symbol for row in panels["drawdown_ranking"].collect()) == [
        "S1",
        "S4",
    ]
    assert_matches_sql(panels["filter_options"], "dash_filter_options", messy.folder)
