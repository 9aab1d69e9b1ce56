"""Business date constants and month arithmetic for run dates and training windows.

Jobs take dates as arguments and never read the system clock, so reruns are deterministic. These are the defaults.
"""

from calendar import monthrange
from datetime import date, timedelta

# There are no records before this date.
FIRST_VALID_DATE = date(2020, 1, 1)
# The date the feeds were extracted; later dates in them are invalid.
EXTRACT_DATE = date(2024, 12, 31)
# The last monthly run that the extract covers.
LATEST_RUN_DATE = EXTRACT_DATE.replace(day=1)
# Data before this date is the drift baseline for later scores and features.
LIVE_SINCE = date(2024, 1, 1)


def add_months(start_date: date, months: int) -> date:
    """Add calendar months, clamping the day to the end of the target month."""
    year, month = divmod(start_date.year * 12 + start_date.month - 1 + months, 12)
    return date(year, month + 1, min(start_date.day, monthrange(year, month + 1)[1]))


def month_starts(start_date: date, end_date: date) -> list[date]:
    """Return every first-of-month date from ``start_date`` to ``end_date``, inclusive."""
    month_diff = (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month
    )
    candidates = (
        add_months(start_date.replace(day=1), offset)
        for offset in range(month_diff + 1)
    )
    return [month_start for month_start in candidates if month_start >= start_date]


def get_run_window_dates(run_date: date, opening: date | None = None) -> list[date]:
    """Return the dates after the previous monthly run, up to and including ``run_date``.

    The initial run, dated ``opening``, also covers all earlier valid dates.
    """
    start_date = (
        FIRST_VALID_DATE
        if run_date == opening
        else add_months(run_date, -1) + timedelta(1)
    )
    return [
        start_date + timedelta(offset)
        for offset in range((run_date - start_date).days + 1)
    ]
