"""Default dates and time zone for the built-in queries."""

from datetime import UTC, datetime

from wordtrail.functions.times import Period

REPORT_PERIOD = Period.trailing(datetime(2024, 5, 1, tzinfo=UTC), days=90)
TRAINING_CUTOFF = datetime(2024, 4, 1, tzinfo=UTC)
VIEWER_TIME_ZONE = "Europe/Berlin"
