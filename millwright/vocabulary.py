"""Domain values used by the plant's systems, kept as named constants so every job
can take them as parameters."""

import datetime as _dt

# Machine states as the plant's systems record them.
RUNNING = "运行"
STANDBY = "待机"
ALARM = "报警"
OFFLINE = "离线"

# Comparison labels written by the baseline comparisons: higher, lower, equal.
HIGHER = "高"
LOWER = "低"
EQUAL = "相同"

# End time that marks a product record as dirty.
SENTINEL_END = _dt.datetime(1900, 1, 1, tzinfo=_dt.timezone.utc)

DEFAULT_AUDIT_USER = "user1"
