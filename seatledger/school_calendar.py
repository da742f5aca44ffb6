"""School year labels and default reporting dates."""

import re
from datetime import date

from seatledger.errors import InputError

ACTIVE_YEAR = "26-27"
COMING_YEAR = "27-28"
LOTTERY_DAY = date(2026, 3, 2)
FIRST_SCHOOL_DAY = date(2026, 8, 17)
CENSUS_DAY = date(2026, 10, 7)
LAST_RECORDED_DAY = date(2026, 12, 18)


def school_year(label: str) -> str:
    """Validate that `label` names two consecutive years, like '26-27', and return it."""
    match = re.fullmatch(r"([0-9]{2})-([0-9]{2})", label)
    if match is None or (int(match[1]) + 1) % 100 != int(match[2]):
        raise InputError(f"{label!r} is not a school year label such as '26-27'")
    return label


def shift_year(year: str, offset: int) -> str:
    """Shift `year` by `offset` school years: shifting '26-27' by -1 gives '25-26'."""
    start_year = int(school_year(year)[:2]) + offset
    return f"{start_year % 100:02d}-{(start_year + 1) % 100:02d}"


def previous_year(year: str) -> str:
    """Return the school year before `year`."""
    return shift_year(year, -1)


def next_year(year: str) -> str:
    """Return the school year after `year`."""
    return shift_year(year, 1)


def years_through(year: str, count: int) -> list[str]:
    """Return `count` consecutive school years ending with `year`, oldest first."""
    return [shift_year(year, offset) for offset in range(1 - count, 1)]
