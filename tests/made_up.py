"""Test data builders. All assets, prices, API responses and corrupted lines are synthetic."""

from __future__ import annotations

import json
import math
import random
import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark import schemas
from tidemark.queries import defaults
from tidemark.sources.inputs import INPUT_SCHEMAS

START_DATE = date(2025, 1, 1)
NOON = datetime(2025, 1, 1, 12)
CSV_HEADER = ",".join(schemas.RAW_PRICES.names).upper()


def day(offset: int) -> date:
    return START_DATE + timedelta(days=offset)


def make_timestamp(when: date, **offset: float) -> datetime:
    return datetime(when.year, when.month, when.day) + timedelta(**offset)


def to_epoch_seconds(time: datetime) -> int:
    return int(time.replace(tzinfo=UTC).timestamp())


def price(
    asset_id: str | None = "abc",
    when: date | None = START_DATE,
    close: float | None = 1.0,
    **others,
) -> dict:
    row = {
        "asset_id": asset_id,
        "symbol": "ABC",
        "name": "Abc",
        "date": when,
        "close": close,
    }
    return {**row, "_ingested_at": NOON, "_batch_id": "b1", **others}


def closes(
    asset_id: str, values: Iterable[float], first: int = 0, **others
) -> list[dict]:
    return [
        price(asset_id, day(first + offset), float(close), **others)
        for offset, close in enumerate(values)
    ]


def make_sentiment_row(
    when: date | None = START_DATE, value: int | None = 50, **others
) -> dict:
    row = {
        "date": when,
        "value": value,
        "classification": "Neutral",
        "_ingested_at": NOON,
        "_batch_id": "b1",
    }
    return {**row, **others}


def make_trade_row(
    trade_id: int, traded_at: datetime, price: float | None = 1.0, **others
) -> dict:
    row = {
        "trade_id": trade_id,
        "asset_id": "abc",
        "traded_at": traded_at,
        "price": price,
        "quantity": 1.0,
    }
    return {**row, "received_at": traded_at, **others}


def make_payload_row(fetch_id: int, body: object, **others) -> dict:
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    row = {
        "fetch_id": fetch_id,
        "batch_id": "b1",
        "job_name": "daily",
        "asset_id": "abc",
        "fetched_at": NOON,
    }
    return {**row, "http_status": 200, "body": body_text, **others}


def _to_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    """Create a DataFrame with the given input table's schema. Missing columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def append_input_file(
    folder: Path | str, table_name: str, rows: Sequence[dict]
) -> None:
    """Atomically append a Parquet file to an input table, so streaming readers never see a partial file."""
    table_folder = Path(folder, f"{table_name}.parquet")
    table_folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), table_folder / "_landing")
    (table_folder / "_landing").rename(table_folder / f"{uuid.uuid4().hex}.parquet")


def write_inputs(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        append_input_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def generate_dirty_market_data(seed: int = 7) -> dict[str, list[dict]]:
    """Generate a small version of every input table with many nulls, NaNs, ties, duplicates, inconsistent spellings and boundary values."""
    rng = random.Random(seed)
    return {
        "raw_prices": _generate_dirty_prices(rng),
        "raw_sentiment": _generate_dirty_sentiment(rng),
        "trade_ticks": _generate_dirty_trades(rng),
        "price_csv_lines": _generate_dirty_csv_lines(rng),
        "sentiment_payloads": _generate_dirty_sentiment_payloads(rng),
        **_generate_dirty_price_payloads(rng),
    }


_ASSET_IDS = (
    "abc",
    "ab-cd2e",
    "",
    "tab\t",
    "éclair",
    "Ωmega",
    "ﬀ",
    "\U0001f680",
    "twin",
    "flat",
    "nearly-flat",
)
_EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -0.0, -2.5)
_BOUNDARY_TIMESTAMPS = (
    defaults.QUARTER_START,
    defaults.MID_QUARTER,
    defaults.LAST_MERGE,
    defaults.LAST_FEATURE_BUILD,
    defaults.CLOSING_CHECK,
)


def _random_timestamp(rng: random.Random, when: date) -> datetime | None:
    jitter = timedelta(microseconds=rng.choice((-1, 0, 0, 1)))
    typical_timestamp = (
        make_timestamp(max(when, day(-2)), hours=rng.choice((0, 6, 6.5, 7, 8, 23.5)))
        + jitter
    )
    return rng.choices(
        (typical_timestamp, rng.choice(_BOUNDARY_TIMESTAMPS) + jitter, None), (16, 3, 1)
    )[0]


def _corrupt_row(
    rng: random.Random, row: dict, dirty_values: dict[str, Sequence], rate: float
) -> dict:
    return row | {
        name: rng.choice(values)
        for name, values in dirty_values.items()
        if rng.random() < rate
    }


def _generate_dirty_prices(rng: random.Random) -> list[dict]:
    day_offsets = range(-60, 93)
    market_returns = {offset: rng.gauss(0, 0.03) for offset in day_offsets}
    rows = []
    for index, asset_id in enumerate(_ASSET_IDS):
        dirty_values = dict.fromkeys(schemas.AMOUNT_COLUMNS, _EDGE_CASE_NUMBERS) | {
            "asset_id": (None, f" {asset_id} ", asset_id.replace("a", "A")),
            "symbol": (None, "", " é "),
            "name": (None, "", f"NAME {index + 2}" if index % 3 == 0 else 'a, "b"'),
            "date": (None, date(1970, 1, 20), date(2026, 2, 1)),
            "_batch_id": (None, "", defaults.FAULTY_BATCH),
        }
        base_price = 10.0 * (index + 1)
        for offset in day_offsets:
            if "flat" in asset_id:
                base_price = 2.0 if asset_id == "nearly-flat" and offset > 40 else 1.0
            else:
                base_price *= math.exp(
                    market_returns[offset] * (index % 4) + rng.gauss(0, 0.012)
                )
            if rng.random() < 0.06 or offset in range(20 + index, 20 + 2 * index):
                continue
            for _ in range(rng.choice((1, 1, 2, 4))):
                close = (
                    base_price
                    if "flat" in asset_id
                    else round(base_price * rng.choice((1, 1, 1.001)), 4)
                )
                amounts = {
                    "open": base_price,
                    "high": close * 1.1,
                    "low": close * 0.9,
                    "volume": rng.randint(1, 3) * 1e3,
                }
                attributes = {
                    "symbol": f"s{index // 2}",
                    "name": f"Name {index}",
                    "market_cap": close * 1e5,
                }
                lineage = {
                    "_ingested_at": _random_timestamp(rng, day(offset)),
                    "_batch_id": rng.choice(("b1", "b2", "B3")),
                }
                row = _corrupt_row(
                    rng,
                    price(
                        asset_id, day(offset), close, **amounts, **attributes, **lineage
                    ),
                    dirty_values,
                    0.04,
                )
                rows += [row, _corrupt_row(rng, row, dirty_values, 0.1)][
                    : rng.choice((1, 1, 2))
                ]
    rows += closes("one-day", [5]) + closes("no-symbol", [1, 2, 4, 3], symbol=None)
    rng.shuffle(rows)
    return rows


def _generate_dirty_sentiment(rng: random.Random) -> list[dict]:
    dirty_values = {
        "date": (None, date(2026, 1, 1)),
        "value": (None, -1, 0, 100, 101),
        "classification": (None, "", " Fear ", "greed", "NONE", 'two\nlines, "quoted"'),
        "_batch_id": (None, ""),
    }
    rows = [
        make_sentiment_row(
            day(offset),
            rng.randint(5, 95),
            classification=rng.choice(("Fear", "Greed")),
        )
        | {"_ingested_at": _random_timestamp(rng, day(offset))}
        for offset in range(-50, 91)
        for _ in range(0 if offset in range(30, 40) else rng.choice((0, 1, 1, 3, 3)))
    ]
    return [_corrupt_row(rng, row, dirty_values, 0.1) for row in rows + rows[::5]]


def _generate_dirty_trades(rng: random.Random) -> list[dict]:
    dirty_values = {
        "price": _EDGE_CASE_NUMBERS,
        "quantity": _EDGE_CASE_NUMBERS,
        "venue": (None,),
        "side": (None, "BUY"),
    }
    gaps = [
        timedelta(seconds=seconds)
        for seconds in (0, 0, 0.25, 70, 600, 1800, 1800.000001, 20_000)
    ]
    delays = [
        timedelta(seconds=seconds)
        for seconds in (-2, 0, 1, 1, 3600, 3600.000001, 150_000)
    ]
    trade_ids = rng.sample(range(10_000), 900)
    rows = []
    for asset_id, n_trades in {
        "abc": 500,
        "twin": 200,
        "flat": 100,
        " ABC": 60,
        "unlisted": 39,
        "one-day": 1,
    }.items():
        traded_at = make_timestamp(day(17))
        for _ in range(n_trades):
            traded_at += rng.choice(gaps)
            details = {
                "quantity": rng.uniform(0.1, 5),
                "venue": rng.choice("xyz"),
                "side": rng.choice(("buy", "sell")),
            }
            row = make_trade_row(
                trade_ids.pop(),
                traded_at,
                rng.choice((0.8, 4.0, 9.5, 70.0)),
                asset_id=asset_id,
                **details,
            )
            rows += [
                _corrupt_row(
                    rng,
                    row | {"received_at": traded_at + rng.choice(delays)},
                    dirty_values,
                    0.06,
                )
            ] * rng.randint(1, 2)
    rng.shuffle(rows)
    return rows


def _generate_dirty_csv_lines(rng: random.Random) -> list[dict]:
    dirty_numbers = ("", '""', "n/a", "NaN", "Infinity", '"1,204.5"', "0", "-1")
    dirty_numbers += ("1e2", ".5", "5.", '"7"', " 1", "1d", "1e999")
    dirty_values = dict.fromkeys(schemas.AMOUNT_COLUMNS, dirty_numbers) | {
        "asset_id": ("", " ABC ", "#abc", "a,b"),
        "name": (
            '"a, ""b"""',
            '"open',
            '""',
            "back\\slash",
            '"ends\\"',
            'in"side',
            " é ",
            '""""',
            "null",
        ),
        "date": ("", "2025-02-30", "2025-1-5", "2025-01-05 00:00:00"),
        "_ingested_at": (
            "",
            "2025-01-01T06:00:00",
            "2025-01-01 24:00:00",
            "2025-01-01 06:00:00.1234567",
        ),
        "_batch_id": ("", '"open', "b1,"),
    }
    lines = [
        CSV_HEADER,
        None,
        "",
        " ",
        "abc,too,few",
        "," * 12,
        CSV_HEADER.lower(),
        CSV_HEADER,
    ]
    for i in range(400):
        fields = dict.fromkeys(schemas.RAW_PRICES.names, repr(rng.uniform(9, 11)))
        fields |= {
            "asset_id": rng.choice(("abc", "twin")),
            "date": day(i // 8).isoformat(),
        }
        fields |= {
            "_ingested_at": f"2025-03-01 06:00:0{rng.choice(('0', '1.5', '1.123456'))}"
        }
        lines += [
            ",".join(_corrupt_row(rng, fields, dirty_values, 0.08).values())
        ] * rng.choice((1, 1, 2))
    return [
        {"line_id": index, "file_name": f"{index % 3}.csv", "line": line}
        for index, line in enumerate(lines)
    ]


_MALFORMED_BODIES = (
    None,
    "",
    " ",
    "<html>502</html>",
    "[]",
    "[{}]",
    "null",
    "7",
    '"text"',
    "{} {}",
    '{"prices": [[1, 2]',
)
_PAYLOAD_FAILURES = {"http_status": (None, 429, 500), "body": _MALFORMED_BODIES}


def _generate_dirty_price_payloads(rng: random.Random) -> dict[str, list[dict]]:
    dirty_series = (None, [], {}, "x", 3, True, [None], [[]])
    dirty_series += ([[1]], [[1, 2, 3]], [[-1, 2]], [[1.5, 2]], [[1, "2"]], [1, 2])
    dirty_metadata = dict.fromkeys(
        ("symbol", "name"), (None, 5, ["x"], {"a": "b"}, True, "", " é ", 'a\\"b')
    )
    price_payloads, metadata_payloads = [], []
    for fetch_id in range(300):
        job_name = rng.choice(("daily", "daily", "manual"))
        fetched_at = make_timestamp(day(rng.randint(90, 96)), hours=6, seconds=fetch_id)
        timestamps = [
            make_timestamp(fetched_at.date(), days=-days_ago)
            for days_ago in (366, 365, 3, 2, 1, 0)
        ] + [fetched_at]
        body = {
            name: [
                [
                    to_epoch_seconds(ts) * 1000,
                    rng.choice((None, 0, -1, *[rng.uniform(9, 11)] * 9)),
                ]
                for ts in timestamps
            ]
            for name in ("prices", "market_caps", "total_volumes")
            if rng.random() > 0.05
        }
        dirty_values = dict.fromkeys(
            ("prices", "market_caps", "Prices", "extra"), dirty_series
        )
        dirty_values["total_volumes"] = ([[0, 1]],)
        body_text = json.dumps(
            _corrupt_row(rng, body, dirty_values, 0.1), indent=rng.choice((None, 1))
        )
        request_fields = {
            "job_name": job_name,
            "fetched_at": fetched_at,
            "batch_id": f"{job_name}-{fetched_at.day}",
        }
        price_payloads.append(
            _corrupt_row(
                rng,
                make_payload_row(
                    fetch_id,
                    body_text,
                    asset_id=rng.choice(_ASSET_IDS[:6]),
                    **request_fields,
                ),
                _PAYLOAD_FAILURES,
                0.1,
            )
        )
        metadata_body = _corrupt_row(
            rng, {"symbol": "sym", "more": {"name": "inner"}}, dirty_metadata, 0.5
        )
        if rng.random() > 0.1:
            metadata_payloads.append(
                _corrupt_row(
                    rng,
                    make_payload_row(fetch_id, metadata_body),
                    _PAYLOAD_FAILURES,
                    0.1,
                )
            )
    asset_jobs = [
        (asset_id, "daily")
        for asset_id in (*_ASSET_IDS[:5], "abc", " TWIN ", "retired")
    ]
    asset_jobs += [(asset_id, "manual") for asset_id in _ASSET_IDS[1:6]]
    tracked_assets = [
        {"asset_id": asset_id, "job_name": job_name}
        for asset_id, job_name in asset_jobs
    ]
    return {
        "price_payloads": price_payloads,
        "asset_meta_payloads": metadata_payloads,
        "tracked_assets": tracked_assets,
    }


def _generate_dirty_sentiment_payloads(rng: random.Random) -> list[dict]:
    dirty_numbers = (
        None,
        "",
        "n/a",
        "45.0",
        45.5,
        45,
        "-3",
        "007",
        " 4",
        "+4",
        "9" * 20,
        True,
        [1],
    )
    dirty_values = {
        "value": (*dirty_numbers, "2147483648"),
        "timestamp": dirty_numbers,
        "value_classification": (None, "", " Fear "),
    }
    rows = []
    for fetch_id in range(30):
        entries = [
            {
                "value": str(rng.randint(0, 120)),
                "timestamp": str(to_epoch_seconds(make_timestamp(day(offset)))),
            }
            for offset in range(85, 96)
        ]
        body = {
            "name": "index",
            "data": [_corrupt_row(rng, entry, dirty_values, 0.2) for entry in entries],
        }
        body = _corrupt_row(
            rng, body, {"data": (None, [], {}, [1], [None], [*entries, "x"])}, 0.2
        )
        request_fields = {
            "job_name": rng.choice(("daily", "manual")),
            "fetched_at": make_timestamp(day(90 + fetch_id % 7), hours=6.5),
        }
        rows.append(
            _corrupt_row(
                rng,
                make_payload_row(fetch_id, body, **request_fields),
                _PAYLOAD_FAILURES,
                0.1,
            )
        )
    return rows
