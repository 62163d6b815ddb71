"""Default dates for jobs that run on a data directory.

The dates are fixed so that reruns on the same tables are deterministic. Every job that uses one
takes it as a parameter; the CLI passes the current date as the run date.
"""

from datetime import date, datetime

# Reference date for ages, trailing windows and due checks.
RUN_DATE = date(2026, 8, 5)

# Timestamp at which replay jobs split the load history into an earlier and a later run.
REPLAY_CUTOFF = datetime(2026, 4, 1)

# Last snapshot (year, month) allowed in the closure model's training data.
TRAINING_MONTH = (2025, 12)
