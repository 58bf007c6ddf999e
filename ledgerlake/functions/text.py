"""Text-cleaning column expressions: white space, numbers, money and categories.

Every function takes and returns a ``Column`` so the work stays inside
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when trimming: the same set that
# Python's ``str.isspace`` reports (ASCII controls, the information
# separators 0x1C-0x1F, NEL, no-break space and the Unicode space separators).
WHITESPACE_RANGES = [
    (0x09, 0x0D),
    (0x1C, 0x20),
    (0x85, 0x85),
    (0xA0, 0xA0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
]


def _java_class(ranges: list[tuple[int, int]]) -> str:
    parts = []
    for lo, hi in ranges:
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "[" + "".join(parts) + "]"


WS_CLASS = _java_class(WHITESPACE_RANGES)
WS_CHARS = "".join(chr(c) for lo, hi in WHITESPACE_RANGES for c in range(lo, hi + 1))

# Decimal number text: optional sign, digits with an optional point and
# fraction (or a point and fraction), then an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Whole number text: optional sign and ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once per row, however often ``use`` names it.

    Spark repeats an expression wherever it is named in a filter or a
    generator. One that is costly and named many times should go through here.
    """
    return F.transform(F.array(value), use)[0]


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing white space, including tabs, newlines and Unicode spaces."""
    return F.btrim(c, F.lit(WS_CHARS))


def parse_number(c: Column) -> Column:
    """Double from trimmed decimal text; NULL for anything outside the number form.

    Spark's own cast accepts forms such as ``12d`` or ``0x1p3``; the regular
    expression guard keeps those (and ``nan``, ``inf``, ``1_000``) out.
    """
    t = trim_ws(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def clean_money(c: Column) -> Column:
    """Money text to double: drop every ``$`` and ``,``, trim, then read the number form.

    ``'$33,517.74'`` gives 33517.74; ``'1.234,50'`` gives 1.2345; ``'(5)'``,
    ``'N/A'`` and empty text give NULL. Negative and zero amounts are kept.
    """
    return parse_number(F.translate(c, "$,", ""))


def parse_int(c: Column) -> Column:
    """Int from trimmed text made of an optional sign and digits; NULL otherwise or on overflow."""
    t = trim_ws(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def normalize_category(c: Column) -> Column:
    """Trim surrounding white space and lower-case; inner text is kept as it is."""
    return F.lower(trim_ws(c))
