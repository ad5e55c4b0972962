"""Calendar features, including Portuguese national holidays computed from the date."""

from shelfcast.functions.values import flag, is_in

# Portuguese national holidays: fixed dates as MMdd, movable dates as day offsets from Easter Sunday.
FIXED_HOLIDAYS = (101, 425, 501, 610, 815, 1005, 1101, 1201, 1208, 1225)
MOVABLE_HOLIDAYS = (-2, 0, 60)

# These holidays were suspended for three years and count as working days in that period.
SUSPENDED_YEARS = (2013, 2014, 2015)
SUSPENDED_FIXED = (1005, 1101, 1201)
SUSPENDED_MOVABLE = (60,)


def easter_sunday(year: str) -> str:
    """Compute Gregorian Easter Sunday using Lichtenberg's form of Gauss's algorithm."""
    century = f"({year} div 100)"
    metonic_year = f"({year} % 19)"
    moon_shift = f"(15 + (3 * {century} + 3) div 4 - (8 * {century} + 13) div 25)"
    moon_age = f"((19 * {metonic_year} + {moon_shift}) % 30)"
    full_moon_offset = f"int({moon_age} - ({moon_age} + {metonic_year} div 11) div 29)"
    return f"next_day(date_add(make_date({year}, 3, 21), {full_moon_offset}), 'Sunday')"


def holiday_count(date: str) -> str:
    """Count the national holidays on a date. A fixed and a movable holiday can coincide."""
    year = f"year({date})"

    def flag_observed(
        day_key: str, holidays: tuple[int, ...], suspended: tuple[int, ...]
    ) -> str:
        is_suspended = f"{is_in(year, SUSPENDED_YEARS)} and {is_in(day_key, suspended)}"
        return flag(f"{is_in(day_key, holidays)} and not ({is_suspended})")

    fixed = flag_observed(
        f"(month({date}) * 100 + day({date}))", FIXED_HOLIDAYS, SUSPENDED_FIXED
    )
    easter_offset = f"datediff({date}, {easter_sunday(year)})"
    return f"({fixed} + {flag_observed(easter_offset, MOVABLE_HOLIDAYS, SUSPENDED_MOVABLE)})"


def calendar_columns(date: str) -> dict[str, str]:
    """Return day of month, weekday (Monday is 0), month and holiday flag (0 for a null date)."""
    return {
        "day_of_month": f"day({date})",
        "day_of_week": f"weekday({date})",
        "month": f"month({date})",
        "holiday_flag": flag(f"{holiday_count(date)} > 0"),
    }
