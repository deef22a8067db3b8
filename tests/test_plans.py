"""Check the physical plan properties that let queries scale to large and skewed inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.made_up import NOON, closes, day, write_inputs
from tests.measuring import measured
from tidemark.operators import point_in_time
from tidemark.plans import checks, curate
from tidemark.queries import analysis, checking, loading, marts, panels, staged
from tidemark.queries.market_data import MarketData
from tidemark.sources.lake import ASSET_FEATURES, FACT_MARKET_DAILY, STG_PRICES

ROW_COUNT = 5000


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (loading.parse_price_payloads, 0),
        (staged.stage_prices_unfiltered, 1),
        (staged.price_revisions, 2),
        (marts.asset_label_history, 2),
        (marts.calendar_volatility, 2),
        (marts.monthly_bars, 2),
        (marts.mart_as_of, 3),
        (checking.dq_null_gate, 2),
        (checking.dq_volume_anomaly, 2),
        (checking.dq_freshness, 2),
        (checking.dq_schema_drift, 1),
        (checking.dq_price_spikes, 2),
        (panels.dash_latest, 4),
        (analysis.regime_spells, 2),
        (analysis.ewma_volatility, 2),
        (analysis.peak_to_trough_drawdown, 2),
        (analysis.top_movers, 3),
        (analysis.hourly_features, 2),
        (analysis.realized_volatility, 3),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_plan_limits_shuffles_and_avoids_unscalable_operators(
    scattered, messy_folder, plan_of, query, shuffles
):
    plan = plan_of(query(scattered, messy_folder))
    assert len(re.findall(r"\bExchange ", plan)) <= shuffles
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|EvalPython", plan)


def test_staging_uses_predicate_pushdown_column_pruning_and_partial_aggregation(
    spark, messy_folder, plan_of
):
    plan = plan_of(MarketData(spark, messy_folder).closes())
    assert "GreaterThan(close,0.0)" in plan
    assert "partial_max" in plan
    assert "market_cap" not in plan


def test_top_movers_applies_window_group_limit_before_shuffle(
    spark, messy_folder, plan_of
):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(analysis.top_movers(spark, messy_folder))
    )


def test_mart_asset_filter_is_pushed_below_shuffles(spark, messy_folder, plan_of):
    plan = plan_of(
        MarketData(spark, messy_folder).mart().filter(F.col("asset_id") == "chosen")
    )
    assert plan.index("partial_max") < plan.index("chosen")


def test_feature_history_aggregates_window_frames_without_sorting(
    spark, messy_folder, plan_of
):
    data = MarketData(spark, messy_folder)
    plan = plan_of(
        point_in_time.feature_history(
            data.raw_prices(), data.raw_sentiment(), data.closes()
        )
    )
    agg_index = plan.index("partial_stddev_samp")
    assert not re.search(
        "Sort|Window|Exchange", plan[agg_index : plan.index("Generate", agg_index)]
    )


@pytest.fixture(scope="module")
def plain_folder(tmp_path_factory) -> str:
    rows = [
        row
        for asset in range(ROW_COUNT // 100)
        for row in closes(f"a{asset}", range(1, 101))
    ]
    return write_inputs(tmp_path_factory.mktemp("plain"), raw_prices=rows)


@pytest.fixture(scope="module")
def built(spark, plain_folder):
    lake = MarketData(spark, plain_folder).built_lake(NOON)
    curate.build_features(lake, lake.staged_prices(), lake.staged_sentiment())
    return lake


def count_table_sized_stages(row_counts: list[int]) -> int:
    return sum(count >= ROW_COUNT / 2 for count in row_counts)


@pytest.mark.parametrize(
    ("job", "scans", "shuffles"),
    [
        (staged.stage_prices, 1, 1),
        (marts.fact_market_daily, 1, 2),
        (marts.compute_features, 2, 2),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_rebuilds_avoid_extra_count_scans_and_write_shuffles(
    spark, plain_folder, job, scans, shuffles
):
    with measured(spark) as metrics:
        job(spark, plain_folder)
    assert (
        count_table_sized_stages(metrics.read),
        count_table_sized_stages(metrics.shuffled),
    ) == (scans, shuffles)


def test_data_tests_scan_staged_prices_once_and_fact_at_most_twice(spark, built):
    with measured(spark) as metrics:
        checks.run_data_tests(built, NOON)
    assert 2 <= count_table_sized_stages(metrics.read) <= 3


def test_merge_computes_source_once(spark, built):
    with measured(spark) as metrics:
        curate.merge_fact(built, built.staged_prices(), built.staged_sentiment(), NOON)
    assert sum(metrics.read) == ROW_COUNT * len(["keys", "source", "target"])
    assert count_table_sized_stages(metrics.shuffled) == len(
        ["keys", "both sides by asset", "result by period"]
    )


@pytest.mark.parametrize(
    "spec", [STG_PRICES, FACT_MARKET_DAILY, ASSET_FEATURES], ids=lambda spec: spec.name
)
def test_date_range_read_prunes_partitions(spark, built, plan_of, spec):
    df = built.table(spec).between(day(35), day(40))
    assert re.search(r"PartitionFilters: \[[^\]]*period", plan_of(df))
    with measured(spark) as metrics:
        assert len(df.collect()) == 6 * ROW_COUNT // 100
    assert sum(metrics.read) <= 28 * ROW_COUNT // 100
