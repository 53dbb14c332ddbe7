"""Declared schemas, key and context column lists of the activity tables."""

from pyspark.sql import types as T

CALENDAR_HOUR = ["year", "month", "day", "hour"]
CALENDAR_DAY = ["year", "month", "day"]

# Tenant context: the five strings that identify one tenant's stream.
CONTEXT = ["org_bucket", "project_bucket", "org_id", "project_id", "environment"]
LEGACY_CONTEXT = ["user_bucket", "project_bucket", "user_id", "project_id", "environment"]

# Legacy columns that were renamed by the organisation-keyed schema.
LEGACY_RENAMES = {"user_bucket": "org_bucket", "user_id": "org_id"}

# Assumed primary key of the activity tables: the ten grouping columns of the
# per-minute query, then seconds and device id.
KEY = CALENDAR_HOUR + CONTEXT + ["minutes", "seconds", "device_id"]
LEGACY_KEY = CALENDAR_HOUR + LEGACY_CONTEXT + ["minutes", "seconds", "device_id"]

# Order of rows inside stored activity files: tenant first, then time, the
# access path of the per-minute series.
ACTIVITY_SORT = CONTEXT + ["minutes", "seconds"]

# Grain of the hourly and daily aggregate tables.
HOURLY_CELL = CALENDAR_HOUR + CONTEXT + ["device_id"]
DAILY_CELL = CALENDAR_DAY + CONTEXT + ["device_id"]

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_TS = T.TimestampNTZType()
_MAP = T.MapType(T.StringType(), T.StringType())


def _struct(pairs):
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


CURRENT = _struct([
    ("year", _I), ("month", _I), ("day", _I), ("hour", _I),
    ("org_bucket", _S), ("project_bucket", _S), ("org_id", _S), ("project_id", _S),
    ("environment", _S), ("minutes", _I), ("seconds", _I), ("device_id", _S),
    ("data_points", _I), ("device_firmware", _S), ("device_type", _S),
    ("transaction_id", _S), ("volume_size", _I), ("timestamp", _TS), ("user_param", _MAP),
])

LEGACY = _struct([
    ("year", _I), ("month", _I), ("day", _I), ("hour", _I),
    ("user_bucket", _S), ("project_bucket", _S), ("user_id", _S), ("project_id", _S),
    ("environment", _S), ("minutes", _I), ("seconds", _I), ("device_id", _S),
    ("device_firmware", _S), ("device_type", _S), ("timestamp", _TS), ("user_param", _MAP),
])

HOURLY = _struct([
    ("year", _I), ("month", _I), ("day", _I), ("hour", _I),
    ("org_bucket", _S), ("project_bucket", _S), ("org_id", _S), ("project_id", _S),
    ("environment", _S), ("device_id", _S), ("txn_count", _L),
])

DAILY = _struct([
    ("year", _I), ("month", _I), ("day", _I),
    ("org_bucket", _S), ("project_bucket", _S), ("org_id", _S), ("project_id", _S),
    ("environment", _S), ("device_id", _S), ("txn_count", _L),
])

MINUTE_REQUESTS = _struct([
    ("request_id", _L),
    ("org_bucket", _S), ("project_bucket", _S), ("org_id", _S), ("project_id", _S),
    ("environment", _S), ("year", _I), ("month", _I), ("day", _I), ("hour", _I),
    ("minute", _I), ("requested_at", _TS),
])

# Declared schema of every table the jobs read, by table name.
TABLES = {
    "data_collector": CURRENT,
    "data_collector2": LEGACY,
    "hourly_aggregator": HOURLY,
    "daily_aggregator": DAILY,
    "minute_requests": MINUTE_REQUESTS,
}

# Columns backfilled when a legacy row is copied into the current schema.
CURRENT_DEFAULTS = {"data_points": 0, "transaction_id": "txn_id", "volume_size": 0}
