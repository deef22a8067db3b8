from __future__ import annotations

import math
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.made_up import (
    NOON,
    START_DATE,
    day,
    make_input_df,
    make_sentiment_row,
    price,
)
from tidemark.operators import deliveries, incremental, staging
from tidemark.queries.market_data import MarketData

LATER = NOON + timedelta(hours=1)


def collect_staged_closes(spark, rows, stage_fn=staging.stage_prices):
    return [
        row.close
        for row in staging.price_view(
            stage_fn(make_input_df(spark, "raw_prices", rows))
        ).collect()
    ]


@pytest.mark.parametrize(
    ("loser", "winner"),
    [
        (price(close=9.0, _batch_id="z"), price(close=2.0, _ingested_at=LATER)),
        (price(close=9.0, _ingested_at=None), price(close=2.0)),
        (price(close=9.0, _batch_id="Z"), price(close=2.0, _batch_id="a")),
        (price(close=9.0, _batch_id=None), price(close=2.0, _batch_id="")),
        (price(close=1.0), price(close=2.0)),
        (price(" ABC ", close=9.0), price(close=2.0, _ingested_at=LATER)),
    ],
)
def test_deduplication_keeps_highest_precedence_record(spark, loser, winner):
    assert collect_staged_closes(spark, [loser, winner, loser]) == [2.0]


def test_deduplicates_by_asset_and_date(spark):
    rows = [
        price(close=1.0),
        price(close=2.0),
        price("xyz", close=3.0),
        price(when=day(1), close=4.0),
    ]
    assert sorted(collect_staged_closes(spark, rows)) == [2.0, 3.0, 4.0]


@pytest.mark.parametrize("invalid", [None, 0.0, -1.0, math.nan, math.inf])
def test_newer_invalid_record_masks_valid_close_only_in_manual_staging(spark, invalid):
    rows = [price(close=2.0), price(close=invalid, _ingested_at=LATER)]
    assert collect_staged_closes(spark, rows) == [2.0]
    assert collect_staged_closes(spark, rows, staging.stage_prices_as_delivered) == []


def test_staging_accepts_string_columns_with_uppercase_names(spark):
    typed_df = make_input_df(
        spark, "raw_prices", [price(close=2.5), price(when=day(1), close=7.0)]
    )
    string_df = typed_df.select(
        [typed_df[name].cast("string").alias(name.upper()) for name in typed_df.columns]
    )
    staged_df = staging.stage_prices(string_df.replace("7.0", "n/a"))
    assert_same_rows(
        staged_df.select("asset_id", "date", "close"), [("abc", START_DATE, 2.5)]
    )


def test_sentiment_keeps_latest_valid_value_and_parses_decimal_strings(spark):
    rows = [
        make_sentiment_row(value=45, classification=" fear "),
        make_sentiment_row(value=101, _ingested_at=LATER),
    ]
    rows += [make_sentiment_row(None), make_sentiment_row(day(1), None)]
    raw_df = make_input_df(spark, "raw_sentiment", rows)
    for source_df in (
        raw_df,
        raw_df.withColumn("value", (raw_df.value + 0.9).cast("string")),
    ):
        assert_same_rows(
            staging.stage_sentiment(source_df), [(START_DATE, 45, "fear", "b1")]
        )


_RAW_PRICE_STRATEGY = st.builds(
    price,
    st.sampled_from(["abc", "ABC ", "xyz", None]),
    st.sampled_from([START_DATE, day(1), None]),
    st.sampled_from([1.0, 2.0, 0.0, None]),
    volume=st.sampled_from([None, 1.0, math.nan]),
    _ingested_at=st.sampled_from([None, NOON, LATER]),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(_RAW_PRICE_STRATEGY, min_size=4, max_size=20),
    st.randoms(use_true_random=False),
)
def test_staging_is_invariant_to_order_duplicates_and_batching(spark, rows, rng):
    shuffled_rows = rng.sample(rows * 2, 2 * len(rows))
    initial_df = make_input_df(spark, "raw_prices", shuffled_rows[:5])
    incremental_df = make_input_df(spark, "raw_prices", shuffled_rows[5:])
    staged_df = staging.stage_prices(initial_df)
    merged_df = staging.deduplicate_prices(
        staged_df.union(
            staging.prepare_candidates(incremental_df).select(staged_df.columns)
        ),
        staging.PRICE_PRECEDENCE,
    )
    assert_same_rows(
        merged_df, staging.stage_prices(make_input_df(spark, "raw_prices", rows))
    )


def test_replacement_rows_match_with_and_without_broadcast(spark, messy_folder):
    data = MarketData(spark, messy_folder)
    withdrawn_df = data.closes().filter("_batch_id = 'b2'")
    remaining_df = deliveries.exclude_batches(data.raw_prices(), ["b2"])
    replacements_df = incremental.find_replacement_rows(withdrawn_df, remaining_df)
    assert not replacements_df.isEmpty()
    assert_same_rows(
        replacements_df,
        incremental.find_replacement_rows(
            withdrawn_df, remaining_df, max_broadcast_keys=0
        ),
    )
