"""Check suite results, and helpers to fail a run when checks do not pass."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tidemark.session import run_concurrently

log = logging.getLogger(__name__)


class QualityError(RuntimeError):
    """Raised when enforced quality checks fail."""


class CheckResult(NamedTuple):
    check_name: str
    observed: float | None
    passed: bool


@dataclass(frozen=True)
class Verdict:
    """The results of a ``suite``, with one ``CheckResult`` per check."""

    suite: str
    findings: tuple[CheckResult, ...]

    @property
    def failed(self) -> list[str]:
        return [result.check_name for result in self.findings if not result.passed]

    @property
    def passed(self) -> bool:
        return not self.failed

    def __str__(self) -> str:
        return (
            f"{self.suite} passed"
            if self.passed
            else f"{self.suite} failed: {', '.join(self.failed)}"
        )


def evaluate_suite(suite: str, reports: Sequence[DataFrame]) -> Verdict:
    """Collect ``reports`` concurrently and log the suite result. Each has one (name, observed, passed) row per check."""
    results = run_concurrently(
        reports[0].sparkSession, *[report.collect for report in reports]
    )
    return build_suite_result(
        suite, (CheckResult(*row) for rows in results for row in rows)
    )


def build_suite_result(suite: str, check_results: Iterable[CheckResult]) -> Verdict:
    """Build and log a ``Verdict`` from individual check results."""
    suite_result = Verdict(suite, tuple(sorted(check_results)))
    log.log(
        logging.INFO if suite_result.passed else logging.WARNING, "%s", suite_result
    )
    return suite_result


def require_passed(*suite_results: Verdict) -> None:
    """Raise ``QualityError`` listing every failed check if any suite failed."""
    if failures := [str(result) for result in suite_results if not result.passed]:
        raise QualityError("; ".join(failures))
