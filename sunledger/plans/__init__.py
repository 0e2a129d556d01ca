"""Runnable jobs over a folder of stored tables.

Each ``run_*`` function takes ``(spark, tables_dir)`` plus optional
parameters, reads the stored tables it needs with declared schemas, runs the
operators (and sinks, for jobs that write), and returns the result as a
DataFrame without collecting it.
"""

from datetime import datetime, timezone

# "Now" of the bundled telemetry snapshot: raw data ends at this instant.
# Jobs that answer relative to the current time take ``now`` as a parameter
# and default to it, so results are reproducible.
SNAPSHOT_NOW = datetime(2023, 1, 31, 12, 0, 0, tzinfo=timezone.utc)

# Days up to and including this instant come from the imported archive in
# the daily report; later days are computed from raw readings.
REPORT_CUTOVER = datetime(2023, 1, 10, 0, 0, 0, tzinfo=timezone.utc)

# The last UTC day of the snapshot that raw readings cover from start to end.
LAST_WHOLE_DAY = datetime(2023, 1, 30, 0, 0, 0, tzinfo=timezone.utc)
