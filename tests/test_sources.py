from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.made_up import (
    CSV_HEADER,
    make_payload_row,
    make_timestamp,
    day,
    make_input_df,
    price,
)
from tests.stopping import stopped_before_publishing
from tidemark import schemas, scratch
from tidemark.plans import layers
from tidemark.session import run_concurrently, with_settings
from tidemark.sources import csv_files, payloads
from tidemark.sources.inputs import Inputs
from tidemark.sources.lake import RAW_PRICES
from tidemark.sources.tables import AppendOnlyTable, Table

OVERWRITABLE_SPEC = replace(RAW_PRICES, append_only=False)


def make_prices_ingested_on(spark, *days):
    return make_input_df(
        spark,
        "raw_prices",
        [
            price(close=float(offset), _ingested_at=make_timestamp(day(offset)))
            for offset in days
        ],
    )


def collect_sorted_closes(df):
    return sorted(row.close for row in df.collect())


@pytest.mark.parametrize(
    ("spec", "write"),
    [(OVERWRITABLE_SPEC, Table.replace), (RAW_PRICES, AppendOnlyTable.append)],
)
def test_failed_or_interrupted_write_leaves_table_unchanged(spark, lake, spec, write):
    table = lake.table(spec)
    write(table, make_prices_ingested_on(spark, 1, 2))
    with pytest.raises(Exception, match="lost task"):
        write(
            table,
            table.read().filter(
                F.assert_true(F.col("close") < 2, "lost task").isNull()
            ),
        )
    with stopped_before_publishing(lake, spec.name):
        write(table, make_prices_ingested_on(spark, 3))
    assert collect_sorted_closes(table.read()) == [1, 2]


def test_overwriting_source_table_preserves_reader_snapshot(spark, lake):
    table = lake.table(OVERWRITABLE_SPEC)
    table.replace(make_prices_ingested_on(spark, 1, 2))
    snapshot_df = table.read()
    assert (
        table.replace(snapshot_df.withColumn("close", F.col("close") * 10)).row_count
        == 2
    )
    assert (
        collect_sorted_closes(snapshot_df),
        collect_sorted_closes(table.read()),
    ) == ([1, 2], [10, 20])


def test_concurrent_write_with_stale_state_fails_without_overwriting(
    spark, lake, monkeypatch
):
    slow_writer = lake.table(RAW_PRICES)
    fast_writer = lake.table(RAW_PRICES)
    stale_state = slow_writer.state()
    fast_writer.append(make_prices_ingested_on(spark, 1))
    monkeypatch.setattr(slow_writer, "state", lambda: stale_state)
    with pytest.raises(FileExistsError):
        slow_writer.append(make_prices_ingested_on(spark, 2))
    assert collect_sorted_closes(fast_writer.read()) == [1]


def test_import_history_preserves_partition_column(spark, lake, tmp_path):
    history_df = make_prices_ingested_on(spark, 1, 2)
    history_df.write.partitionBy("date").parquet(f"{tmp_path}/raw_prices.parquet")
    layers.import_history(lake, Inputs(spark, str(tmp_path)), [RAW_PRICES])
    assert_same_rows(lake.read(RAW_PRICES), history_df)


def test_replace_periods_does_not_rewrite_other_partitions(spark, lake):
    table = lake.table(OVERWRITABLE_SPEC)
    table.replace(make_prices_ingested_on(spark, 1, 2, 2, 3))
    untouched_files = table.replaced_by([str(day(1))]).inputFiles()
    table.replace_periods(
        table.periods_of(make_prices_ingested_on(spark, 2, 3)),
        make_prices_ingested_on(spark, 2, 4),
    )
    assert collect_sorted_closes(table.read()) == [1, 2, 4]
    assert untouched_files and set(untouched_files) < set(table.read().inputFiles())
    with pytest.raises(ValueError, match="outside the replaced periods"):
        table.replace_periods([str(day(2))], make_prices_ingested_on(spark, 1))


@pytest.mark.parametrize("unit", ["month", "day", "hour"])
def test_date_range_filter_is_exact_for_any_partition_granularity(spark, lake, unit):
    table = lake.table(OVERWRITABLE_SPEC)
    end_of_day_row = price(close=9.5, _ingested_at=make_timestamp(day(9), hours=23.9))
    table.replace(
        make_prices_ingested_on(spark, 1, 5, 9, 10).union(
            make_input_df(spark, "raw_prices", [end_of_day_row, {}])
        ),
        unit=unit,
    )
    assert collect_sorted_closes(table.between(day(5), day(9))) == [5, 9, 9.5]
    assert collect_sorted_closes(table.between(day(10))) == [10]


def test_listed_data_folders_expose_current_rows_as_plain_parquet(spark, lake):
    raw_table = lake.table(RAW_PRICES)
    other_table = lake.table(replace(OVERWRITABLE_SPEC, name="other"))
    for days in ((1, 2), (2,)):
        raw_table.append(make_prices_ingested_on(spark, *days))
        other_table.replace_periods(
            [str(day(2))], make_prices_ingested_on(spark, *days)
        )
    with stopped_before_publishing(lake, RAW_PRICES.name):
        raw_table.append(make_prices_ingested_on(spark, 3))
    folder_rows = layers.list_data_folders(lake).collect()
    for name, expected in ((RAW_PRICES.name, [1, 2, 2]), ("other", [1, 2])):
        current_folders = [
            row.folder for row in folder_rows if row.table_name == name and row.current
        ]
        assert collect_sorted_closes(spark.read.parquet(*current_folders)) == expected
    assert sorted(row.table_name for row in folder_rows if not row.current) == [
        "other",
        RAW_PRICES.name,
    ]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_import_history_is_idempotent_for_any_format(
    spark, lake, tmp_path, file_format
):
    history_df = make_prices_ingested_on(spark, 1, 1, 2)
    source_df = (
        history_df
        if file_format == "json"
        else history_df.toDF(*[name.upper() for name in history_df.columns])
    )
    source_df.write.format(file_format).save(f"{tmp_path}/raw_prices.{file_format}")
    for _ in range(2):
        layers.import_history(
            lake, Inputs(spark, str(tmp_path), file_format), [RAW_PRICES]
        )
    assert_same_rows(lake.read(RAW_PRICES), history_df)


def test_large_single_file_is_repartitioned_for_parsing(spark, tmp_path):
    lines_df = spark.range(20_000, numPartitions=1).select(
        F.sha2(F.col("id").cast("string"), 256).alias("line")
    )
    lines_df.write.parquet(f"{tmp_path}/price_csv_lines.parquet")
    repartitioned_df = Inputs(spark, str(tmp_path)).read_for_parsing("price_csv_lines")
    partitions_by_size = sum(
        file.stat().st_size for file in tmp_path.glob("*/*.parquet")
    ) // (256 * 1024)
    assert partitions_by_size > 1 and repartitioned_df.rdd.getNumPartitions() == min(
        partitions_by_size, spark.sparkContext.defaultParallelism
    )
    assert repartitioned_df.count() == 20_000


def test_csv_round_trip_preserves_values(spark, tmp_path):
    names = [
        None,
        "",
        " padded ",
        'a,"b"',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash\\",
        "null",
        "#1",
    ]
    names += ["é\U0001f680", '""']
    numbers = [
        None,
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        -0.0,
        123456789.12345679,
    ]
    rows = [price(name, name=name, _batch_id=name) for name in names] + [
        price(close=close) for close in numbers
    ]
    rows += [
        {},
        price(when=date(1, 1, 1), _ingested_at=datetime(2025, 3, 9, 2, 30, 0, 123_456)),
    ]
    original_df = make_input_df(spark, "raw_prices", rows)
    csv_files.write_csv(original_df, f"{tmp_path}/csv")
    reloaded_df = csv_files.read_csv(spark, f"{tmp_path}/csv", schemas.RAW_PRICES)
    assert sorted(map(repr, reloaded_df.collect())) == sorted(
        map(repr, original_df.collect())
    )


def test_read_price_export_handles_crlf_and_malformed_lines(spark, tmp_path):
    # Synthetic CSV lines; the last two are intentionally malformed.
    lines = [
        CSV_HEADER,
        'abc,A,"a, b",2025-01-01,,,,2.5,n/a,,,s,b1',
        "",
        "abc,short",
        'abc,A,"open,,,,,,,,,,',
    ]
    (tmp_path / "export.csv").write_bytes("\r\n".join(lines).encode())
    parsed_df = csv_files.read_price_export(spark, str(tmp_path)).select(
        "status", "name", "close", "volume", "_batch_id"
    )
    assert_same_rows(
        parsed_df,
        [("ok", "a, b", 2.5, None, "b1"), *[("malformed", None, None, None, None)] * 2],
    )


def test_multiline_fields_span_splits_and_unclosed_quote_affects_one_line(
    spark, tmp_path
):
    # Synthetic CSV lines; those with an unclosed quote are intentionally malformed.
    names = ["two\nlines", "plain", 'cr\r\nlf, "and"\n\nmore', "\n"] * 5
    lines = [
        'abc,A,"{}",2025-01-01,,,,2.5,,,,s,b1'.format(name.replace('"', '""'))
        for name in names
    ]
    (tmp_path / "export.csv").write_bytes(
        "\n".join([lines[0], 'abc,A,"open,', *lines[1:], 'abc,"last']).encode()
    )
    small_split_session = with_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "37"}
    )
    parsed_df = csv_files.read_price_export(small_split_session, str(tmp_path)).select(
        "status", "name"
    )
    assert_same_rows(
        parsed_df, [("ok", name) for name in names] + [("malformed", None)] * 2
    )


def test_replace_csv_only_overwrites_previous_exports(spark, tmp_path):
    for days in ((1, 2, 3), (4,)):
        assert csv_files.replace_csv(
            make_prices_ingested_on(spark, *days), f"{tmp_path}/export"
        ) == len(days)
    assert collect_sorted_closes(
        csv_files.read_csv(spark, f"{tmp_path}/export", schemas.RAW_PRICES)
    ) == [4]
    csv_files.write_csv(make_prices_ingested_on(spark, 5), f"{tmp_path}/foreign")
    with pytest.raises(FileExistsError):
        csv_files.replace_csv(make_prices_ingested_on(spark, 6), f"{tmp_path}/foreign")
    assert collect_sorted_closes(
        csv_files.read_csv(spark, f"{tmp_path}/foreign", schemas.RAW_PRICES)
    ) == [5]


def test_price_arrays_are_zipped_by_position_not_timestamp(spark):
    prices = [[0, 1], [86_399_999, None], [86_400_000, -3]]
    body = {"prices": prices, "total_volumes": [[5, 10]], "other": {"prices": 1}}
    points_df = payloads.explode_price_points(
        payloads.parse_price_responses(
            make_input_df(spark, "price_payloads", [make_payload_row(1, body)])
        )
    )
    first_date = date(1970, 1, 1)
    second_date = date(1970, 1, 2)
    assert_same_rows(
        points_df.select("point_no", "date", "close", "volume", "market_cap"),
        [
            (0, first_date, 1.0, 10.0, None),
            (1, first_date, None, None, None),
            (2, second_date, -3.0, None, None),
        ],
    )


def test_invalid_responses_have_expected_rejection_reason(spark):
    # Synthetic API responses, most of them intentionally malformed.
    cases = [
        ("{}", None),
        ('{"prices": null, "market_caps": []}', None),
        ('{"prices": [[253402300799999, 1e308]]}', None),
        ('{"prices": [[253402300800000, 1]]}', "BAD_SHAPE"),
        ('{"prices": [[1, 1e999]]}', "BAD_SHAPE"),
        ('{"prices": [[1, "NaN"]]}', "BAD_SHAPE"),
        ('{"prices": [[1, ""]]}', "BAD_SHAPE"),
        ('{"prices": [[1, true]]}', "BAD_SHAPE"),
        ('{"prices": [["1", 1]]}', "BAD_SHAPE"),
        ('{"prices": [[null, 1]]}', "BAD_SHAPE"),
        ('{"prices": [[1, [1]]]}', "BAD_SHAPE"),
        ('{"prices": [{"t": 1, "v": 2}]}', "BAD_SHAPE"),
        ('{"prices": ""}', "BAD_SHAPE"),
        ('{"prices": [], "total_volumes": [[1]]}', "BAD_SHAPE"),
        ('{"prices": [[1, NaN]]}', "NOT_JSON_OBJECT"),
        ('{"prices": []} trailing', "NOT_JSON_OBJECT"),
        ('{"prices": "x", "cut": ', "NOT_JSON_OBJECT"),
        ('{"prices": [], "_end_of_json_text": true}', None),
        ('{"prices": []},{"_end_of_json_text": true}', "NOT_JSON_OBJECT"),
        ('[{"prices": []}]', "NOT_JSON_OBJECT"),
    ]
    rows = [make_payload_row(index, body) for index, (body, _) in enumerate(cases)]
    parsed_df = payloads.parse_price_responses(
        make_input_df(spark, "price_payloads", rows)
    )
    assert_same_rows(parsed_df.select("body", "reason"), cases)


def test_materialize_writes_to_session_checkpoint_dir(own_scratch, tmp_path):
    assert all(
        str(tmp_path) in file
        for file in scratch.materialize(own_scratch.range(3)).inputFiles()
    )


def test_temporary_table_is_deleted_on_context_exit(spark):
    with scratch.temporarily(spark.range(3)) as temp_df:
        files = [Path(urlparse(file).path) for file in temp_df.inputFiles()]
        assert temp_df.count() == 3 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
