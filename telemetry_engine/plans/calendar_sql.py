"""DuckDB SQL predicates for real receive times, used by the SQL that states
each job's result: the same rules as ``functions.calendar``."""

VALID_DATE = "month BETWEEN 1 AND 12 AND day >= 1 AND try(make_date(year, month, day)) IS NOT NULL"
VALID_HOUR = VALID_DATE + " AND hour BETWEEN 0 AND 23"
VALID_MINUTE = VALID_HOUR + " AND minutes BETWEEN 0 AND 59"
VALID_SECOND = VALID_MINUTE + " AND seconds BETWEEN 0 AND 59"
