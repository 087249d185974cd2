"""Default dates for queries.

The dates are fixed so that query results depend only on the input tables. Scheduled CLI commands pass
today's date instead.
"""

from datetime import date, datetime

RUN_DATE = date(2025, 4, 10)
DASHBOARD_DAY = "2025-04-03"
PUBLISHED_DAY = "2025-04-09"

# Readings fetched at or after this time are late-arriving data, merged into a table built from earlier readings.
LATE_READINGS_FROM = datetime(2025, 4, 8)

# Train/test split: models are trained on readings before this time and tested on the rest.
TEST_START_TIME = datetime(2025, 4, 3)
