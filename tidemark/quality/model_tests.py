"""Declarative data tests for the staging and curated models.

Each test defines a failure condition. All tests on a model share a single scan, and every test runs even if others
fail.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.market import REGIMES, SENTIMENT_LABELS, SENTIMENT_RANGE
from tidemark.quality import rules
from tidemark.quality.verdict import CheckResult, Verdict, build_suite_result
from tidemark.session import run_concurrently

Models = Mapping[str, DataFrame]

FACT = "fact_market_daily"
DATED_MODELS = (FACT, "stg_market_sentiment")


@dataclass(frozen=True)
class RowTest:
    """Row-level test that counts one failure per row of ``model`` matching ``is_broken``."""

    name: str
    model: str
    is_broken: Column


@dataclass(frozen=True)
class ValueTest:
    """Categorical column test that counts one failure per distinct non-null value of ``offending`` in ``model``."""

    name: str
    model: str
    offending: Column


@dataclass(frozen=True)
class UniqueKeyTest:
    """Uniqueness test that counts one failure per duplicated ``key`` in ``model``. A model has at most one key."""

    name: str
    model: str
    key: tuple[str, ...]
    nulls_count: bool = True


@dataclass(frozen=True)
class RelationshipTest:
    """Foreign key test that counts one failure per row of ``model`` whose non-null ``column`` is not in ``parent``."""

    name: str
    model: str
    column: str
    parent: str


Test = RowTest | ValueTest | UniqueKeyTest | RelationshipTest


def not_null(model: str, *columns: str) -> list[RowTest]:
    """Build one test per column that counts the rows where it is null."""
    return [
        RowTest(f"not_null:{model}.{column}", model, F.isnull(column))
        for column in columns
    ]


def unique(model: str, column: str) -> UniqueKeyTest:
    """Build a test that counts duplicated values. Nulls are ignored; check them with ``not_null``."""
    return UniqueKeyTest(
        f"unique:{model}.{column}", model, (column,), nulls_count=False
    )


def accepted_values(model: str, column: str, values: Sequence[str]) -> ValueTest:
    """Build a test that counts distinct values not in ``values``. Nulls are ignored; check them with ``not_null``."""
    return ValueTest(
        f"accepted_values:{model}.{column}",
        model,
        F.when(~F.col(column).isin(*values), F.col(column)),
    )


def relationships(model: str, column: str, parent: str) -> RelationshipTest:
    """Build a test that counts rows whose value is missing from the same column of ``parent``."""
    return RelationshipTest(f"relationships:{model}.{column}", model, column, parent)


def standard_suite(today: date) -> list[Test]:
    """Return the data contract tests for the staging tables and views, and the dimension, fact and mart tables."""
    return [
        *not_null("stg_prices", "asset_id", "date"),
        *not_null("stg_market_prices", "asset_id", "date", "close"),
        *not_null("stg_sentiment", "date", "fear_greed_value"),
        unique("stg_sentiment", "date"),
        *not_null("stg_market_sentiment", "date", "fear_greed_value"),
        unique("stg_market_sentiment", "date"),
        accepted_values("stg_market_sentiment", "classification", SENTIMENT_LABELS),
        RowTest(
            "fear_greed_in_range",
            "stg_market_sentiment",
            ~F.col("fear_greed_value").between(*SENTIMENT_RANGE),
        ),
        *not_null(
            "dim_asset", "asset_id", "symbol", "first_seen_date", "last_seen_date"
        ),
        unique("dim_asset", "asset_id"),
        *not_null(FACT, "asset_id", "date", "close"),
        relationships(FACT, "asset_id", "dim_asset"),
        UniqueKeyTest("fact_unique_key", FACT, schemas.ASSET_DAY_KEY),
        RowTest(
            "prices_non_negative", FACT, reduce(or_, rules.amount_rules().values())
        ),
        *(
            RowTest("no_future_dates", model, F.col("date") > today)
            for model in DATED_MODELS
        ),
        accepted_values("mart_volatility", "volatility_regime", REGIMES),
    ]


def run_tests(models: Models, tests: Sequence[Test]) -> Verdict:
    """Run the tests concurrently across models. Failure counts are summed for tests that share a name."""
    tests_by_model = defaultdict(list)
    failures = Counter()
    for test in tests:
        tests_by_model[test.model].append(test)
    spark = next(iter(models.values())).sparkSession
    for counts in run_concurrently(
        spark,
        *(partial(_count_failures, models, *entry) for entry in tests_by_model.items()),
    ):
        failures.update(counts)
    return build_suite_result(
        "data tests",
        (CheckResult(name, count, count == 0) for name, count in failures.items()),
    )


def _count_failures(
    models: Models, model: str, tests: Sequence[Test]
) -> dict[str, int]:
    """A model's rows are counted by key, the counts are rolled up to the columns with parents, and then to one."""
    tests_by_alias = {f"test_{index}": test for index, test in enumerate(tests)}

    def get_tests(test_type: type) -> dict[str, Test]:
        return {
            name: test
            for name, test in tests_by_alias.items()
            if isinstance(test, test_type)
        }

    key_columns = {
        column for test in get_tests(UniqueKeyTest).values() for column in test.key
    }
    foreign_keys = {test.column for test in get_tests(RelationshipTest).values()}
    if (
        len({test.key for test in get_tests(UniqueKeyTest).values()}) > 1
        or key_columns
        and not foreign_keys <= key_columns
    ):
        raise ValueError(
            f"{model} can have only one key, and that must include the columns with parents"
        )
    df = models[model].withColumns(
        {name: test.offending for name, test in get_tests(ValueTest).items()}
    )
    if not (key_columns or get_tests(RelationshipTest)):
        # Only failing rows are needed here, so predicate pushdown can skip clean row groups using their statistics.
        failure_conditions = [
            *(test.is_broken for test in get_tests(RowTest).values()),
            *map(F.isnotnull, get_tests(ValueTest)),
        ]
        df = df.filter(reduce(or_, failure_conditions))
    row_aggs = [
        F.count_if(test.is_broken).alias(name)
        for name, test in get_tests(RowTest).items()
    ]
    value_aggs = [F.collect_set(name).alias(name) for name in get_tests(ValueTest)]
    counts = df.groupBy(*sorted(key_columns | foreign_keys)).agg(
        F.count("*").alias("rows"), *row_aggs, *value_aggs
    )
    for name, test in get_tests(UniqueKeyTest).items():
        should_check_key = reduce(and_, map(F.isnotnull, test.key)) | F.lit(
            test.nulls_count
        )
        counts = counts.withColumn(
            name, (should_check_key & (F.col("rows") > 1)).cast("bigint")
        )
    if foreign_keys:
        sums = [
            F.sum(name).alias(name)
            for name in ("rows", *get_tests(RowTest), *get_tests(UniqueKeyTest))
        ]
        counts = counts.groupBy(*sorted(foreign_keys)).agg(
            *sums,
            *(_union_value_sets(name).alias(name) for name in get_tests(ValueTest)),
        )
    for name, test in get_tests(RelationshipTest).items():
        parent_keys = (
            models[test.parent].select(F.col(test.column).alias(name)).distinct()
        )
        orphan_count = F.when(F.isnull(name) & F.isnotnull(test.column), F.col("rows"))
        counts = counts.join(
            parent_keys, F.col(test.column) == F.col(name), "left"
        ).withColumn(name, orphan_count)
    totals = [
        F.size(_union_value_sets(name)) if name in get_tests(ValueTest) else F.sum(name)
        for name in tests_by_alias
    ]
    return {
        test.name: total or 0
        for test, total in zip(tests, counts.agg(*totals).collect()[0], strict=True)
    }


def _union_value_sets(column: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(column)))
