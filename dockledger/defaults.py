"""Default locale and reporting period for jobs."""

from datetime import date, datetime

ZONE = "Asia/Jakarta"
LANGUAGE = "US"

FIRST_DAY = date(2024, 9, 1)
LAST_DAY = date(2025, 7, 31)

# As-of date and wall-clock time (in ZONE) that saved runs and drills use for the reporting period.
CLOSING_DAY = date(2025, 8, 1)
CLOSING_TIME = datetime(2025, 8, 1, 12, 0)

# Models train on records completed before this date and score those started on or after it.
TRAINING_CUTOFF = date(2025, 5, 1)

# Streams that replay historical data are stopped and restarted when they reach this date.
REPLAY_RESTART = date(2025, 2, 1)
