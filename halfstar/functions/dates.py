"""Round epoch seconds to UTC dates arithmetically, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, year

from halfstar.functions.sql import quoted

SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
FIRST_SUNDAY_EPOCH_DAY = 3  # 1970-01-04, in days since the epoch


def nearest_day(seconds: str = "ts") -> Column:
    """Return the date of the nearest midnight; noon rounds up."""
    return _date_from_epoch_days(
        f"floor((double({quoted(seconds)}) + {SECONDS_PER_DAY // 2}) / {SECONDS_PER_DAY})"
    )


def nearest_week(seconds: str = "ts") -> Column:
    """Return the date of the nearest Sunday midnight; Wednesday noon rounds up."""
    weeks_expr = f"floor((double({quoted(seconds)}) - {FIRST_SUNDAY_EPOCH_DAY * SECONDS_PER_DAY} + {SECONDS_PER_WEEK // 2}) / {SECONDS_PER_WEEK})"
    return _date_from_epoch_days(f"{weeks_expr} * 7 + {FIRST_SUNDAY_EPOCH_DAY}")


def review_year(seconds: str = "ts") -> Column:
    """Return the year of the nearest midnight, so a new year starts at noon on 31 December."""
    return year(nearest_day(seconds))


def years_since(year_col: str, date_col: str) -> Column:
    """Return the calendar years from ``year_col`` to ``date_col``; negative for earlier dates."""
    return expr(f"try_subtract(year({quoted(date_col)}), {quoted(year_col)})")


def _date_from_epoch_days(days_expr: str) -> Column:
    return expr(f"date_from_unix_date(try_cast({days_expr} AS INT))")
