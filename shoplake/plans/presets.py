"""Parameters of the standard run the named jobs default to."""

from __future__ import annotations

import datetime as dt

# The current date of the standard run; lookbacks count back from its midnight.
AS_OF = dt.date(2026, 12, 31)
# The export job's default lookback in days.
DAYS_BACK = 30
# Processing instant stamped on exported rows of the standard run (UTC).
PROCESSED_AT = dt.datetime(2027, 1, 1, 2, 0, 0, tzinfo=dt.timezone.utc)
# Default number of ranks of the top-customer report.
TOP_LIMIT = 100
# Storage prefix and entity of the monthly snapshots.
PREFIX = "raw"
ENTITY = "orders"
