"""The default reporting period for queries."""

from datetime import date, datetime

FIRST_DAY = date(2025, 3, 1)
NOW = datetime(2025, 6, 30, 23)
TODAY = NOW.date()

MONTH_ENDS = (
    date(2025, 3, 31),
    date(2025, 4, 30),
    date(2025, 5, 31),
    date(2025, 6, 30),
)
LAST_FROZEN_DAY = date(2025, 6, 27)
MERGE_CUTOFFS = (datetime(2025, 5, 1), datetime(2025, 6, 1), datetime(2025, 6, 16))
LAST_WEEK_START = datetime(2025, 6, 23)

# Limits and models are fitted on data dated before these cutoffs.
LIMITS_TRAINING_CUTOFF = date(2025, 6, 1)
LATENESS_TRAINING_CUTOFF = date(2025, 5, 15)
