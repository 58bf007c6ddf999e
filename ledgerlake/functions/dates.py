"""Date and time column expressions that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import once, trim_ws

# Origination date layouts, tried in this order.
ISO_DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
DAY_MONTHNAME_YEAR = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$"
US_SLASH_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"

# English three-letter month abbreviations, January first.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]

# ISO-8601 payment time: date, optional 'T' or space and hh:mm[:ss[.ffffff]],
# then an optional zone Z, +hh, +hhmm or +hh:mm.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.([0-9]{1,6}))?)?"
    r"(?:(Z)|([+-])([01][0-9]|2[0-3])(?::?([0-5][0-9]))?)?)?$"
)


def _make_date(year: Column, month: Column, day: Column) -> Column:
    return F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def _month_number(abbrev: Column) -> Column:
    months = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS)
                            for x in (F.lit(m), F.lit(i + 1))])
    return months[F.lower(abbrev)]


def _groups(t: Column, pattern: str, groups: list[int]) -> Column:
    """Array of the chosen capture groups of ``pattern`` in ``t`` (one regex pass)."""
    return F.split(F.regexp_replace(t, pattern, "|".join(f"${i}" for i in groups)), r"\|")


def parse_origination_date(c: Column) -> Column:
    """Date from text in one of three layouts; NULL when no layout fits or the day does not exist.

    Layouts, first match wins: ``YYYY-M-D``; ``D-Mon-YYYY`` with an English
    month abbreviation in any case; ``M/D/YYYY`` (always month first).
    Each layout is rewritten to year|month|day and the parts are read once.
    """
    t = trim_ws(c)
    ymd = (F.when(t.rlike(ISO_DATE), _groups(t, ISO_DATE, [1, 2, 3]))
           .when(t.rlike(DAY_MONTHNAME_YEAR), _groups(t, DAY_MONTHNAME_YEAR, [3, 2, 1]))
           .when(t.rlike(US_SLASH_DATE), _groups(t, US_SLASH_DATE, [3, 1, 2])))

    def date(parts: Column) -> Column:
        month = F.coalesce(parts[1].try_cast("int"), _month_number(parts[1]))
        return _make_date(parts[0].try_cast("int"), month, parts[2].try_cast("int"))

    return once(ymd, date)


def parse_utc_timestamp(c: Column) -> Column:
    """UTC wall-clock ``timestamp_ntz`` from ISO-8601 text with ``Z``, an offset or no zone.

    Text without a zone is already UTC and a bare date means midnight. The
    offset is applied arithmetically, so the session time zone plays no part.
    Text outside the accepted form, or naming a day or time that does not
    exist, gives NULL.
    """
    def instant(t: Column) -> Column:
        # What follows the minutes holds a sign only in front of an offset.
        tail = F.substr(t, F.lit(17))
        local = F.regexp_replace(t, r"^(.{16}[0-9:.]*).*$", "$1").try_cast("timestamp_ntz")

        def minutes(sign: str) -> Column:
            offset = F.substring_index(tail, sign, -1)
            return (F.left(offset, F.lit(2)).try_cast("int") * 60
                    + F.when(F.length(offset) > 2, F.right(offset, F.lit(2)).try_cast("int")).otherwise(0))

        behind_utc = F.when(F.contains(tail, F.lit("+")), -minutes("+")).when(F.contains(tail, F.lit("-")), minutes("-"))
        return F.when(t.rlike(TIMESTAMP_PATTERN), F.timestamp_add("MINUTE", F.coalesce(behind_utc, F.lit(0)), local))

    return once(trim_ws(c), instant)


def utc_wall_clock(instant: Column) -> Column:
    """The UTC date and time of a timestamp, whatever the session time zone."""
    seconds = (F.unix_micros(instant).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def timestamp_parsed(c: Column, parsed: Column) -> Column:
    """True when the text is NULL or parsed to a timestamp."""
    return c.isNull() | parsed.isNotNull()


def date_key(d: Column) -> Column:
    """Integer ``YYYYMMDD`` key of a date (or of the calendar day of a ``timestamp_ntz``)."""
    d = F.to_date(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week_sunday_zero(d: Column) -> Column:
    """Day of week with 0 = Sunday through 6 = Saturday."""
    return (F.dayofweek(d) - 1).cast("int")


#: Months that a date can move by and still be a date, whatever day it starts from.
MAX_MONTHS = 12 * 2000


def maturity(origination: Column, term_months: Column) -> Column:
    """Origination plus the term in calendar months; NULL where no calendar reaches that far."""
    return F.when(F.abs(term_months.cast("long")) <= MAX_MONTHS, F.add_months(origination, term_months))


def is_after_maturity(day: Column, origination: Column, term_months: Column) -> Column:
    """Whether a day lies after maturity; for terms beyond the calendar their sign tells."""
    return F.when(F.abs(term_months.cast("long")) <= MAX_MONTHS,
                  day > F.add_months(origination, term_months)).otherwise(day.isNotNull() & (term_months < 0))


def calendar_parts(d: Column) -> list[Column]:
    """date_key, year, quarter, month, day and day_of_week columns of a date."""
    return [
        date_key(d).alias("date_key"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
        day_of_week_sunday_zero(d).alias("day_of_week"),
    ]


def landing_date(source_file: Column) -> Column:
    """Date in the ``dt=YYYY-MM-DD`` part of a landed file path; NULL when absent or impossible."""
    return F.regexp_extract(source_file, r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date")
