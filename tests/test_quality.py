from __future__ import annotations

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_named_sql
from tests.made_up import (
    NOON,
    START_DATE,
    make_timestamp,
    closes,
    day,
    make_input_df,
    make_sentiment_row,
    price,
)
from tidemark import schemas
from tidemark.analytics.regimes import QUANTILES
from tidemark.functions.times import interval_literal, timestamp_literal
from tidemark.operators.frames import small_frame
from tidemark.quality import gates, lineage, model_tests, profiles
from tidemark.quality.verdict import QualityError, evaluate_suite, require_passed
from tidemark.queries import analysis, checking
from tidemark.queries.market_data import MarketData

NOW = make_timestamp(day(10), hours=8)
TICK = timedelta(microseconds=1)


def evaluate_quality_gates(spark, prices=(), sentiment=(), staged=(), **options):
    tables = [
        make_input_df(spark, "raw_prices", prices),
        make_input_df(spark, "raw_sentiment", sentiment),
    ]
    reports = gates.daily_gates(
        *tables, make_input_df(spark, "raw_prices", staged), NOW, **options
    )
    return {
        name: (observed, passed)
        for name, observed, passed in evaluate_suite("gates", reports).findings
    }


def test_gates_pass_at_exact_thresholds(spark):
    old_row = price(close=None, _ingested_at=NOW - timedelta(hours=48))
    findings = evaluate_quality_gates(
        spark,
        [old_row],
        [make_sentiment_row(day(offset)) for offset in (4, 5, 5, 9, 10)],
        [price()],
    )
    assert findings == {
        "raw_nulls": (0, True),
        "staged_duplicates": (0, True),
        "freshness": (48, True),
        "sentiment_coverage": (3, True),
        "volume_anomaly": (None, True),
    }


def test_all_gates_run_and_fail_beyond_thresholds(spark):
    rows = [price(close=None, _ingested_at=NOW - timedelta(hours=24))] * 4 + [
        price(_ingested_at=NOW + TICK)
    ]
    findings = evaluate_quality_gates(
        spark,
        rows,
        [make_sentiment_row(day(offset)) for offset in (3, 4, 5, 6, 11)],
        [price()] * 3,
    )
    assert [
        findings[name]
        for name in (
            "raw_nulls",
            "staged_duplicates",
            "sentiment_coverage",
            "volume_anomaly",
        )
    ] == [
        (4, False),
        (1, False),
        (4, False),
        (0.4, False),
    ]
    assert not evaluate_quality_gates(
        spark, [price(_ingested_at=NOW - timedelta(hours=48) - TICK)]
    )["freshness"][1]


def test_empty_table_fails_freshness_only_in_strict_mode(spark):
    assert evaluate_quality_gates(spark)["freshness"] == (None, True)
    assert evaluate_quality_gates(spark, strict=True)["freshness"] == (None, False)


def test_enforced_gates_raise_with_failed_check_names(spark, empty_folder):
    with pytest.raises(QualityError, match="failed: sentiment_coverage$"):
        checking.quality_gates(spark, empty_folder, enforce=True)


def test_every_data_test_fails_on_invalid_data(spark):
    def make_model_df(schema, *rows):
        return small_frame(
            spark, [[row.get(name) for name in schema.names] for row in rows], schema
        )

    prices_df = make_model_df(schemas.STAGED_PRICES, {})
    invalid_sentiment = {
        "date": day(1),
        "fear_greed_value": 101,
        "classification": "fear",
    }
    sentiment_df = make_model_df(
        schemas.STAGED_SENTIMENT, {}, {}, invalid_sentiment, invalid_sentiment
    )
    orphan = {
        "asset_id": "xyz",
        "date": day(1),
        "close": 1.0,
        "low": -1.0,
        "volume": -1.0,
    }
    models = {
        "stg_prices": prices_df,
        "stg_market_prices": prices_df,
        "stg_sentiment": sentiment_df,
        "stg_market_sentiment": sentiment_df,
        "dim_asset": make_model_df(
            schemas.DIM_ASSET, {}, {"asset_id": "abc"}, {"asset_id": "abc"}
        ),
        "fact_market_daily": make_model_df(
            schemas.DAILY_FACT, {}, orphan, orphan, orphan
        ),
        "mart_volatility": make_model_df(
            schemas.MART,
            {},
            {"volatility_regime": "WILD"},
            {"volatility_regime": "WILD"},
        ),
    }
    result = model_tests.run_tests(models, model_tests.standard_suite(START_DATE))
    failures = {finding.check_name: finding.observed for finding in result.findings}
    assert len(result.failed) == 26
    assert (
        failures["relationships:fact_market_daily.asset_id"]
        == failures["prices_non_negative"]
        == 3
    )
    assert (
        failures["unique:stg_sentiment.date"]
        == failures["accepted_values:mart_volatility.volatility_regime"]
        == 1
    )
    assert failures["no_future_dates"] == 5
    with pytest.raises(QualityError, match="fact_unique_key"):
        require_passed(result)


def test_batch_shifts_flags_wrong_currency_but_not_corrections_or_revisions(spark):
    factors = {
        "first": [1.0] * 12,
        "revised": [1.05, 0.95] * 6,
        "in euros": [0.9] * 12,
        "corrected": [1.0] * 12,
    }
    rows = []
    for offset, (batch_id, values) in enumerate(factors.items()):
        rows += closes(
            "abc",
            values,
            _batch_id=batch_id,
            _ingested_at=make_timestamp(day(20 + offset)),
        )
    shifts_df = lineage.batch_shifts(make_input_df(spark, "raw_prices", rows)).select(
        "_batch_id", "shifted_share", "suspect"
    )
    assert_same_rows(
        shifts_df,
        [("revised", 0.5, False), ("in euros", 1.0, True), ("corrected", 0.0, False)],
    )


@pytest.fixture
def flood(spark):
    """Return skewed raw prices with far more keys than the sketches track exactly; one hot key has a third of the rows."""
    row_id = F.col("id")
    asset_id = (
        F.when(row_id % 3 == 0, " HOT")
        .when(row_id % 90 == 1, "warm")
        .when(row_id % 210 == 2, "mild")
    )
    columns = {
        "asset_id": asset_id.otherwise((row_id % 150_001).cast("string")),
        "date": F.date_add(F.lit(START_DATE), (row_id % 7).cast("int")),
        "close": F.lit(1.0),
        "_ingested_at": timestamp_literal(NOON)
        + (row_id % 5) * interval_literal(timedelta(days=2)),
    }
    return spark.range(400_000).withColumns(columns).to(schemas.RAW_PRICES)


def assert_key_estimates(raw_df):
    valid_df = raw_df.where("close > 0 AND close < double('inf')").select(
        F.to_date("_ingested_at"), F.lower(F.trim("asset_id")), "date"
    )
    rows = valid_df.dropna().toDF("day", "asset", "date").toArrow().to_pandas()
    estimates = profiles.estimate_distinct_keys(raw_df).collect()
    assert {row.ingest_date: row.valid_rows for row in estimates} == Counter(rows.day)
    for estimate in estimates:
        for suffix, days in (("", 1), ("_7d", 7)):
            window_rows = rows[
                rows.day.between(
                    estimate.ingest_date - timedelta(days=days - 1),
                    estimate.ingest_date,
                )
            ]
            exact_counts = window_rows.asset.nunique(), len(
                window_rows[["asset", "date"]].drop_duplicates()
            )
            approx_counts = estimate[f"assets{suffix}"], estimate[f"asset_days{suffix}"]
            assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_distinct_key_estimates_are_within_five_percent(spark, flood, messy_folder):
    assert_key_estimates(flood)
    assert_key_estimates(MarketData(spark, messy_folder).raw_prices())


def test_distinct_key_estimates_ignore_duplicates_and_row_order(flood):
    actual_df = profiles.estimate_distinct_keys(flood.union(flood).repartition(3))
    assert_same_rows(
        actual_df.drop("valid_rows"),
        profiles.estimate_distinct_keys(flood).drop("valid_rows"),
    )


def test_finds_heavy_hitters_in_high_cardinality_data(flood):
    heavy_hitters = {
        row.asset_id: (row.estimated_rows, row.total_rows)
        for row in profiles.find_heavy_hitter_assets(flood).collect()
    }
    assert heavy_hitters == {
        "hot": (pytest.approx(133_334, abs=1000), 400_000),
        "warm": (pytest.approx(4445, abs=1000), 400_000),
    }


@pytest.mark.parametrize("inputs", ["sample_folder", "messy_folder"])
def test_approx_return_quantiles_are_within_rank_error_bound(request, spark, inputs):
    folder = request.getfixturevalue(inputs)
    features = run_named_sql("compute_features", folder).to_pandas()
    groups = features.groupby(
        [features.date.map(lambda value: value.replace(day=1)), "volatility_regime"]
    ).return_1d
    estimates = analysis.approx_return_quantiles(spark, folder).collect()
    assert len(estimates) == groups.ngroups
    for estimate in estimates:
        values = np.sort(
            groups.get_group((estimate.month_start, estimate.volatility_regime))
        )
        assert estimate.row_count == len(values)
        for name, quantile in QUANTILES.items():
            ranks = np.flatnonzero(values == estimate[name]) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1
            )


def test_detects_duplicate_key_when_rows_have_different_violations(spark):
    df = make_input_df(
        spark,
        "raw_sentiment",
        [
            make_sentiment_row(classification="odd"),
            make_sentiment_row(classification="odder"),
            make_sentiment_row(),
        ],
    )
    suite = [
        model_tests.unique("index", "date"),
        model_tests.accepted_values("index", "classification", ["Neutral"]),
    ]
    assert [
        finding.observed
        for finding in model_tests.run_tests({"index": df}, suite).findings
    ] == [2, 1]
