"""Default reporting dates for the plans.

Fixed dates make reruns reproducible; scheduled runs pass their own dates.
"""

from datetime import UTC, date, datetime

# The warehouse's last closed day, used as the as-of date for reports.
AS_OF = date(2024, 12, 16)

# The last date requested from the feeds, and the timestamp for rows written by a trial load.
END_DATE = date(2025, 1, 10)
RUN_TIME = datetime(2025, 1, 11, tzinfo=UTC)

# Models train on data before this cutoff, and point-in-time rebuilds stop at it.
CUTOFF = datetime(2024, 10, 1, tzinfo=UTC)
CUTOFF_DATE = CUTOFF.date()
