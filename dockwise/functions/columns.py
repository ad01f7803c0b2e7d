"""Column expressions used by the cleaning transforms and the reports.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.  Casts never fail: a value
that does not read as the target type becomes NULL, row counts never change.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockwise.schemas import (
    DAY_PARTS,
    EARTH_RADIUS_M,
    FALSE_TEXTS,
    OTHER_DAY_PART,
    TRUE_TEXTS,
    UNKNOWN_LABEL,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_integer(c: Column | str) -> Column:
    """Whole number from text: surrounding spaces ignored, decimals rounded half away
    from zero, anything else (empty, '-', words, beyond 64 bits) NULL."""
    text = F.trim(_col(c))
    # Nearly all are plain whole numbers, which read much faster without the decimal.
    return F.coalesce(text.try_cast("long"), text.try_cast("decimal(38,0)").try_cast("long"))


# A cast would also take type suffixes ("905d") and words ("NaN").
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def safe_double(c: Column | str) -> Column:
    """Double from a decimal number in text, surrounding spaces ignored, or NULL."""
    value = F.trim(_col(c))
    return F.when(value.rlike(_NUMBER), value.try_cast("double"))


def safe_boolean(c: Column | str) -> Column:
    """Boolean from text ('1', 't', 'true', 'y', 'yes' / '0', 'f', 'false', 'n', 'no',
    any case, edge spaces ignored), else NULL."""
    v = F.lower(F.trim(_col(c)))
    return F.when(v.isin(*TRUE_TEXTS), F.lit(True)).when(v.isin(*FALSE_TEXTS), F.lit(False))


def _two_digit_part(c: Column) -> Column:
    """Left-pad a date part to two characters (longer text is cut to its first two)
    and read it as an int if both characters are digits."""
    padded = F.lpad(c, 2, "0")
    # Comparing characters is several times faster than a regular expression.
    digits = [F.substring(padded, place, 1).between("0", "9") for place in (1, 2)]
    return F.when(digits[0] & digits[1], padded.cast("int"))


def timestamp_from_parts(
    year: Column | str,
    month: Column | str,
    day: Column | str,
    hour: Column | str,
    minute: Column | str,
) -> Column:
    """Zoneless timestamp from five text parts, or NULL.

    The year text ``11`` stands for 2011; any other year must be four digits.
    The other parts are zero-padded to two characters.  Parts must form a real
    calendar minute (no 30 February, no hour 24).  Building the value from parts
    keeps it independent of the session time zone.
    """
    y = _col(year)
    year_num = F.when(y == "11", F.lit(2011)).when(y.rlike("^[0-9]{4}$"), y.cast("int"))
    return F.try_make_timestamp_ntz(
        year_num,
        _two_digit_part(_col(month)),
        _two_digit_part(_col(day)),
        _two_digit_part(_col(hour)),
        _two_digit_part(_col(minute)),
        F.lit(0),
    )


_ISO_SECONDS = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])$"


def parse_iso_timestamp(c: Column | str) -> Column:
    """Zoneless timestamp from ``yyyy-MM-dd HH:mm:ss`` text, else NULL."""
    c = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, _ISO_SECONDS, i).cast("int")

    return F.when(
        c.rlike(_ISO_SECONDS),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6)),
    )


def parse_iso_date(c: Column | str) -> Column:
    """Date from ``yyyy-MM-dd`` text, else NULL."""
    return parse_iso_timestamp(F.concat(_col(c), F.lit(" 00:00:00"))).cast("date")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from one zoneless timestamp to another, whatever the session's time zone."""
    start, end = _col(start), _col(end)
    days = F.date_diff(end.cast("date"), start.cast("date")).cast("long")
    clock = [(part(end) - part(start)) * size for part, size in ((F.hour, 3600), (F.minute, 60), (F.second, 1))]
    return days * 86400 + clock[0] + clock[1] + clock[2]


def decode_labels(code: Column | str, labels: Mapping[int, str], default: str = UNKNOWN_LABEL) -> Column:
    """Simple CASE: map codes to labels, anything else (NULL included) to ``default``."""
    code = _col(code)
    out = None
    for k, label in labels.items():
        out = F.when(code == k, F.lit(label)) if out is None else out.when(code == k, F.lit(label))
    return out.otherwise(F.lit(default))


def day_part(hour: Column | str, parts: Iterable[tuple[int, int, str]] = DAY_PARTS, default: str = OTHER_DAY_PART) -> Column:
    """Searched CASE: the label of the first inclusive hour range that holds ``hour``."""
    hour = _col(hour)
    out = None
    for lo, hi, label in parts:
        cond = (hour >= lo) & (hour <= hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; 0.0 when the divisor is zero or NULL."""
    return F.when(F.coalesce(denominator, F.lit(0)) == 0, F.lit(0.0)).otherwise(
        numerator.cast("double") / denominator.cast("double")
    )


def clamp(x: Column, lo: Column, hi: Column) -> Column:
    """Bound ``x`` to ``[lo, hi]``; NULL if any argument is NULL (an unknown
    capacity must not clamp to a false zero)."""
    return F.when(
        x.isNotNull() & lo.isNotNull() & hi.isNotNull(), F.greatest(lo, F.least(hi, x))
    )


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in decimal degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_m) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def strip_char(c: Column | str, chars: str) -> Column:
    """Remove every ``chars`` character from both ends of the text."""
    return F.btrim(_col(c), F.lit(chars))


def format_day(ts: Column | str) -> Column:
    """``dd/MM/yyyy`` text of a timestamp (NULL stays NULL)."""
    return F.date_format(_col(ts), "dd/MM/yyyy")
