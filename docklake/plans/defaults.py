"""Default parameters of the named queries. They are fixed so that results do not depend on the run date."""

from datetime import UTC, date, datetime

CHECK_TIME = datetime(2026, 11, 2, 13, tzinfo=UTC)
CHECK_TIME_AFTER_INGEST = datetime(2026, 11, 4, 3, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2026, 10, 30, tzinfo=UTC)

TRIAL_SYSTEMS = ("velmora", "oskerby", "007")

SCAN_SYSTEMS = ("velmora", "007")
SCAN_FIRST_DATE = date(2026, 10, 31)
SCAN_LAST_DATE = date(2026, 11, 1)
