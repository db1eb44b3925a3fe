"""Default parameters of the jobs when the caller gives none."""

# Run date a single-run job reports on.
RUN_DATE = "2024-06-24"
# Load time stamped on rows that a job normalises or rolls up.
LOAD_TIME = "2024-07-01 00:00:00"
# First run a backfill loads.
BACKFILL_START = "2024-06-01"
# Days before the run date that a run's request window starts.
LOOKBACK_DAYS = 8
