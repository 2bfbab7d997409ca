"""Column helpers: every one is a built-in Spark expression, so it runs inside
whole-stage code generation with no Python in the data path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from valuecraft.config import SEGMENT_HIGH_ABOVE, SEGMENT_MID_ABOVE, SEGMENT_NAMES

# Accepted order-time shapes after trimming: a date, or a date, a space or 'T',
# and a time with an optional fraction of 1 to 6 digits.
CREATED_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$"

# Whole-string integer with an optional sign, as a form field must be typed.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Characters counted as surrounding white space: space, tab, new line, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, new lines); null stays null."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def created_kind(raw: str | Column) -> Column:
    """'blank' for null or empty text, 'bad' for text that is no real instant, else 'ok'."""
    text = strip_space(raw)
    return (
        F.when(text.isNull() | (text == ""), F.lit("blank"))
        .when(parse_created(raw).isNull(), F.lit("bad"))
        .otherwise(F.lit("ok"))
    )


def parse_created(raw: str | Column) -> Column:
    """Order time text to ``timestamp_ntz``; null when the text is blank or not a real instant.

    One regular expression checks the shape; the fields then sit at fixed
    positions, and ``try_make_timestamp_ntz`` checks the calendar (so
    2018-02-30 or 25:00 give null instead of an error).
    """
    text = strip_space(raw)
    has_time = F.length(text) >= 19

    def field(pos: int, size: int) -> Column:
        return F.substring(text, pos, size).cast("int")

    fraction = F.rpad(F.substring(text, 21, 6), 6, "0")
    seconds = F.concat(F.substring(text, 18, 2), F.lit("."), fraction).cast("decimal(8,6)")
    made = F.try_make_timestamp_ntz(
        field(1, 4),
        field(6, 2),
        field(9, 2),
        F.when(has_time, field(12, 2)).otherwise(F.lit(0)),
        F.when(has_time, field(15, 2)).otherwise(F.lit(0)),
        F.when(has_time, seconds).otherwise(F.lit(0).cast("decimal(8,6)")),
    )
    # Seconds must stay below 60: make_timestamp would roll 60 into the next minute.
    return F.when(text.rlike(CREATED_PATTERN) & (~has_time | (field(18, 2) < 60)), made)


def year_month(ts: str | Column) -> Column:
    """100 x year + month, as an int; null when the time is null."""
    t = _col(ts)
    return (F.year(t) * 100 + F.month(t)).cast("int")


def line_amount(quantity: str | Column, unit_price: str | Column) -> Column:
    """Quantity times unit price, exact decimal; null if either is null."""
    return (_col(quantity).cast("decimal(11,0)") * _col(unit_price)).cast("decimal(27,4)")


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a ``datetime`` or ISO text, independent of any time zone."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def ntz_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock time.

    Built from the date and the time-of-day fields, which a ``timestamp_ntz``
    carries without any zone, so the session time zone never shifts it.
    """
    t = _col(ts)
    day = F.unix_date(t.cast("date")).cast("bigint")
    clock = (
        F.hour(t).cast("bigint") * 3_600_000_000
        + F.minute(t).cast("bigint") * 60_000_000
        + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint")
    )
    return day * _MICROS_PER_DAY + clock


def utc_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of an instant (``timestamp`` with zone)."""
    return F.unix_micros(_col(ts))


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (floor), not calendar-day changes."""
    diff = ntz_micros(end) - ntz_micros(start)
    day = F.lit(_MICROS_PER_DAY)
    return ((diff - F.pmod(diff, day)) / day).cast("bigint")


def micros_to_ntz(micros: str | Column) -> Column:
    """Inverse of :func:`ntz_micros`."""
    m = _col(micros).cast("bigint")
    day = F.lit(_MICROS_PER_DAY)
    days = ((m - F.pmod(m, day)) / day).cast("int")
    return F.timestamp_add("MICROSECOND", F.pmod(m, day), F.date_from_unix_date(days).cast("timestamp_ntz"))


def overall_score(recency_cluster: str | Column, frequency_cluster: str | Column, revenue_cluster: str | Column) -> Column:
    """Unweighted sum of the three cluster ranks, 0 to 9; null if any is null."""
    return (_col(recency_cluster) + _col(frequency_cluster) + _col(revenue_cluster)).cast("int")


def value_segment(score: str | Column, mid_above: int = SEGMENT_MID_ABOVE, high_above: int = SEGMENT_HIGH_ABOVE) -> Column:
    """Low (score <= mid_above), Mid (<= high_above) or High value; null score gives null."""
    s = _col(score)
    low, mid, high = SEGMENT_NAMES
    return F.when(s > high_above, F.lit(high)).when(s > mid_above, F.lit(mid)).when(s.isNotNull(), F.lit(low))


def segment_code(segment: str | Column, strict: bool = True) -> Column:
    """Segment name to 0/1/2. Any other non-null name raises when ``strict``, else gives null."""
    s = _col(segment)
    low, mid, high = SEGMENT_NAMES
    coded = F.when(s == low, F.lit(0)).when(s == mid, F.lit(1)).when(s == high, F.lit(2))
    if strict:
        coded = coded.when(s.isNotNull(), F.raise_error(F.concat(F.lit("unknown segment: "), s)).cast("int"))
    return coded.cast("int")


def parse_integer_field(raw: str | Column) -> Column:
    """Typed form text to a 64-bit integer, or null when it is not a plain signed integer.

    Surrounding white space is ignored; decimals, exponents, separators, hex
    and anything that overflows 64 bits give null.
    """
    text = strip_space(raw)
    return F.when(text.rlike(INTEGER_PATTERN), F.regexp_replace(text, r"^\+", "").try_cast("bigint"))


def hash_fraction_bucket(prefix: str, key: str | Column, modulus: int = 10_000) -> Column:
    """First 8 hex digits of md5('<prefix><key>') as an integer, mod ``modulus``.

    Depends only on the key, so an account lands in the same split or fold
    whatever the partitioning or the rows around it.
    """
    digest = F.md5(F.concat(F.lit(prefix), _col(key).cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(modulus))
