"""Default query parameters, fixed so that results do not depend on the current time."""

from datetime import date, datetime

# Fallback for rows whose date cannot be parsed.
RUN_DATE = date(2025, 3, 1)

# Models and outlier fences are fitted on data received before this time.
HISTORY_CUTOFF = datetime(2024, 7, 1)

# Monthly totals are initially loaded as of this time and then refreshed.
REFRESH_CUTOFF = datetime(2024, 10, 1)
