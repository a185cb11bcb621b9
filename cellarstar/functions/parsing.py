"""Lenient and strict parsers for the all-text staging feeds.

Every parser here is a Column expression built from Spark built-ins, so it stays
inside whole-stage code generation and never calls back into Python.  The
lenient parsers follow one rule: trim the text, treat empty or unparsable text
as NULL.  The strict parsers raise an error instead, which fails the job.

Timestamps are built with ``try_make_timestamp_ntz`` from fixed-position
fields, so the result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date and timestamp layouts for price and discount feeds.
INTEGER_PATTERN = r"^[0-9]+$"
SIGNED_INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Accepted layouts: full-match pattern and the 1-based positions of year, month,
# day, hour, minute and second (0 for a missing time part, meaning midnight).
_LAYOUTS = {
    "iso_date": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", (1, 6, 9, 0, 0, 0)),
    "iso_datetime": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", (1, 6, 9, 12, 15, 18)),
    "iso_t_datetime": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$", (1, 6, 9, 12, 15, 18)),
    "us_date": (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", (7, 1, 4, 0, 0, 0)),
    "us_datetime": (r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$", (7, 1, 4, 12, 15, 18)),
    "compact_date": (r"^[0-9]{8}$", (1, 5, 7, 0, 0, 0)),
}
# Width of each field: year 4, the others 2.
_WIDTHS = (4, 2, 2, 2, 2, 2)

# Layouts of the price list and discount rules.
FEED_TIMESTAMP_LAYOUTS = ("iso_date", "iso_datetime", "us_date", "us_datetime", "compact_date")
# Layouts of customer and staff birth, hire dates.
PERSON_DATE_LAYOUTS = ("iso_date", "iso_datetime", "iso_t_datetime", "us_date", "compact_date")



def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def try_integer(col: Column | str) -> Column:
    """Trimmed digit string as a bigint; anything else (or overflow) is NULL."""
    c = F.trim(_as_col(col))
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def try_decimal(col: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Trimmed decimal text rounded half away from zero to ``scale`` places.

    Digits with an optional sign and point; anything else, or a value that does
    not fit ``decimal(precision, scale)``, is NULL.
    """
    c = F.trim(_as_col(col))
    # One cast, hence one rounding: 1.00499 is 1.00, not 1.01 by way of 1.005.
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(f"decimal({precision},{scale})"))


def try_timestamp(col: Column | str, layouts=FEED_TIMESTAMP_LAYOUTS) -> Column:
    """Trimmed text in one of ``layouts`` as ``timestamp_ntz``; otherwise NULL.

    Impossible dates and times (February 30, month 13, second 60) are NULL.  A date without a time
    means midnight.  The layout is recognised once; every layout has fixed
    field positions, so the fields are plain substrings.  All six fields are
    unconditional arguments of one ``try_make_timestamp_ntz`` call, which lets
    Spark evaluate the shared layout test once per row.
    """
    c = F.trim(_as_col(col))
    kind = None
    for i, name in enumerate(layouts):
        hit = c.rlike(_LAYOUTS[name][0])
        kind = F.when(hit, F.lit(i)) if kind is None else kind.when(hit, F.lit(i))

    def field(f: int) -> Column:
        out = None
        for i, name in enumerate(layouts):
            pos = _LAYOUTS[name][1][f]
            value = F.substring(c, pos, _WIDTHS[f]).cast("int") if pos else F.lit(0)
            out = F.when(kind == i, value) if out is None else out.when(kind == i, value)
        return out

    second = field(5)
    return F.try_make_timestamp_ntz(*[field(f) for f in range(5)], F.when(second < 60, second))


def try_date(col: Column | str, layouts=PERSON_DATE_LAYOUTS) -> Column:
    """Trimmed text in one of ``layouts`` as a date; otherwise NULL."""
    return try_timestamp(col, layouts).cast("date")


def strict_integer(col: Column | str, what: str) -> Column:
    """Trimmed signed integer text as a bigint; other non-NULL text fails the job."""
    c = F.trim(_as_col(col))
    value = F.when(c.rlike(SIGNED_INTEGER_PATTERN), c.try_cast("bigint"))
    failed = value.isNull() & c.isNotNull()
    return F.when(failed, F.raise_error(F.concat(F.lit(f"unparsable {what}: "), c)).cast("bigint")).otherwise(value)


def strict_us_day(col: Column | str, what: str) -> Column:
    """Day from the first 10 characters of trimmed ``MM/dd/yyyy ...`` text.

    The time of day is ignored.  Non-NULL text that does not hold a valid
    date there fails the job.
    """
    prefix = F.substring(F.trim(_as_col(col)), 1, 10)
    parsed = try_timestamp(prefix, ("us_date",)).cast("date")
    failed = parsed.isNull() & prefix.isNotNull()
    return F.when(failed, F.raise_error(F.concat(F.lit(f"unparsable {what}: "), prefix)).cast("date")).otherwise(
        parsed
    )


def collation_key(col: Column | str) -> Column:
    """Key that compares text ignoring case and trailing blanks."""
    return F.lower(F.rtrim(_as_col(col)))


def min_collated(col: Column | str) -> Column:
    """Aggregate: the lowest non-NULL value by :func:`collation_key`, ties by raw text.

    The chosen spelling is returned unchanged; NULL only when all are NULL.
    A plain minimum holds one value for each group, where collected spellings would
    take a set for each.
    """
    c = _as_col(col)
    return F.min(F.when(c.isNotNull(), F.struct(collation_key(c).alias("k"), c.alias("v")))).getField("v")


def region_name(col: Column | str) -> Column:
    """Unified region spelling for reports: trimmed, lower case, first letter upper.

    NULL, empty text and ``n/a`` in any case give ``'N/A'``.
    """
    c = F.lower(F.trim(_as_col(col)))
    named = F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 1 << 30))
    return F.when(c.isNull() | c.isin("", "n/a"), F.lit("N/A")).otherwise(named)


def recode_region(col: Column | str) -> Column:
    """Sales region recode: ``NORTH`` in any case (untrimmed) becomes ``Central``."""
    c = _as_col(col)
    return F.when(F.upper(c) == "NORTH", F.lit("Central")).otherwise(c)
