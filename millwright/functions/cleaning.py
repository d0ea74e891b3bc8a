"""Column expressions that clean and convert raw job-log values.

Each function takes and returns a ``Column`` built from native Spark
expressions, so cleaning stays inside whole-stage code generation and needs
no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.schemas import PLANNED_CATEGORIES

# Raw states that mean a job is still running, and those that mean it ended.
OPEN_STATES = ("OPEN", "START", "STARTED", "RUNNING", "ACTIVE")
CLOSED_STATES = ("CLOSE", "COMPLETE", "COMPLETED", "FINISH", "FINISHED")

# Lower-cased texts a text flag treats as true; anything else is false.
TRUE_FLAGS = ("true", "1", "yes", "on")

# Leading or trailing Unicode white space (tabs included).
_OUTER_WS = r"(?U)^\s+|\s+$"
# An optionally signed decimal number with an optional exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
_DATETIME = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) "
    r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.([0-9]{1,6}))?$"
)


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col) -> Column:
    """Remove Unicode white space at both ends (Spark's ``trim`` keeps tabs)."""
    return F.regexp_replace(_c(col), _OUTER_WS, "")


def clean_machine_id(col) -> Column:
    """Strip, delete every ``Machine`` then every ``machine``, strip again.

    An empty result becomes NULL; other cases such as ``MACHINE7`` stay.
    """
    s = strip_ws(col)
    s = F.replace(s, F.lit("Machine"), F.lit(""))
    s = F.replace(s, F.lit("machine"), F.lit(""))
    s = strip_ws(s)
    return F.when(s != "", s)


def normalize_state(col) -> Column:
    """Trim and upper-case a state and map its synonyms to OPENED or CLOSED."""
    s = F.upper(strip_ws(col))
    return (
        F.when(s.isin(*OPEN_STATES), F.lit("OPENED"))
        .when(s.isin(*CLOSED_STATES), F.lit("CLOSED"))
        .otherwise(s)
    )


def repair_end_time(col) -> Column:
    """An end time before 1970 is the source's placeholder for no end: NULL."""
    c = _c(col)
    return F.when(F.year(c) >= 1970, c)


def _second_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.date_part(F.lit("SECOND"), ts)


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` on the wall clock, truncated
    toward zero; NULL unless both exist.

    Built from the calendar day and the second of the day, so a session time
    zone with a daylight-saving switch between the two times changes nothing
    (``timestamp_diff`` reads times without zone in the session zone).
    """
    s, e = _c(start), _c(end)
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("decimal(20,6)")
    return (days * 86400 + (_second_of_day(e) - _second_of_day(s))).cast("long")


def text_flag(col) -> Column:
    """Text flag to boolean: true only for the lower-cased TRUE_FLAGS, untrimmed."""
    return F.lower(_c(col)).isin(*TRUE_FLAGS)


def truncated_number(col) -> Column:
    """Decimal text (trimmed) to a long truncated toward zero, else NULL.

    Out-of-range values give NULL.  The number is read as an exact decimal;
    fraction digits that it could only round are cut off first.
    """
    s = F.regexp_replace(strip_ws(col), r"(\.[0-9]{18})[0-9]+$", "$1")
    return F.when(s.rlike(_DECIMAL), s.try_cast("decimal(38,18)").try_cast("long"))


def parse_duration(col) -> Column:
    """Seconds from duration text.

    An integer text (ASCII digits, optional sign and surrounding spaces) is
    itself; ``H:M:S`` or ``M:S`` of integer parts is summed without range
    checks; otherwise a decimal number truncated toward zero; blank,
    anything else, or a value beyond the long range is NULL.  ANSI ``try_cast`` to long accepts exactly the
    integer forms and rejects decimals and exponents.
    """
    c = _c(col)
    parts = F.split(c, ":")
    n = F.size(parts)

    def part(i):
        return F.get(parts, i).try_cast("long")

    def times(c, k):
        return F.try_multiply(c, F.lit(k).cast("long"))

    # try_ arithmetic: an absurd hour part gives NULL instead of failing the query
    hms = F.try_add(F.try_add(times(part(0), 3600), times(part(1), 60)), part(2))
    ms = F.try_add(times(part(0), 60), part(1))
    return F.when(c.contains(":"), F.when(n == 3, hms).when(n == 2, ms)).otherwise(
        F.coalesce(c.try_cast("long"), truncated_number(c))
    )


def parse_timestamp(col) -> Column:
    """Timestamp from ``y-M-d H:m:s`` (optionally with a 1-6 digit fraction)
    or from a date alone; any other text, or an impossible date, is NULL."""
    c = _c(col)
    p = F.split(c, "[-: .]")

    def num(i):
        return F.get(p, i).try_cast("int")

    frac = F.rpad(F.coalesce(F.get(p, 6), F.lit("")), 6, "0")
    secs = F.concat(F.get(p, 5), F.lit("."), frac).cast("decimal(16,6)")
    full = F.try_make_timestamp_ntz(num(0), num(1), num(2), num(3), num(4), secs)
    day = F.try_make_timestamp_ntz(num(0), num(1), num(2), F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"))
    return F.when(c.rlike(_DATETIME) & (num(5) < 60), full).when(c.rlike(_DATE), day)


def is_planned(category_col) -> Column:
    return _c(category_col).isin(*PLANNED_CATEGORIES)
