"""SQL expressions for UTC calendar buckets of a ``timestamp`` column.

They use epoch seconds, so results do not depend on the session time zone.
"""

SECONDS_PER_DAY = 86_400

UTC_DATE = f"date_from_unix_date(int(unix_seconds(timestamp) DIV {SECONDS_PER_DAY}))"
UTC_HOUR = "timestamp_seconds(unix_seconds(timestamp) DIV 3600 * 3600)"
UTC_WEEK = f"trunc({UTC_DATE}, 'WEEK')"
UTC_MONTH = f"year({UTC_DATE}) * 100 + month({UTC_DATE})"
