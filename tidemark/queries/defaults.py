"""Default parameters of the built-in queries, which report on Q1 2025. Each can be overridden by an argument."""

from __future__ import annotations

from datetime import date, datetime

from tidemark.analytics.correlation import CorrelationPeriod
from tidemark.quality.replay import CheckSchedule
from tidemark.serving.dashboard import Selection

QUARTER = CorrelationPeriod(date(2025, 1, 1), date(2025, 3, 31))
QUARTER_SELECTION = Selection(first=QUARTER.first, last=QUARTER.last)
QUARTER_START = datetime(2025, 1, 1)
MID_QUARTER = datetime(2025, 2, 15)

# The quarter's last check, the replay schedule covering the quarter, and the run that loads the following week.
CLOSING_CHECK = datetime(2025, 3, 31, 8)
REPLAY_SCHEDULE = CheckSchedule(QUARTER.first, date(2025, 4, 3))
NEXT_RUN = datetime(2025, 4, 7, 8)

# Last build times of the incrementally refreshed tables.
LAST_MERGE = datetime(2025, 3, 1)
LAST_FEATURE_BUILD = datetime(2025, 3, 21)

TRAINING_CUTOFF = date(2025, 2, 1)
FAULTY_BATCH = "manual_20250310_143000"
