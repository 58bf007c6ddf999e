"""SQL text fragments for the DuckDB statements of the staging rules.

The plans carry reference SQL constants, written for DuckDB over the landed
tables (``loan_records``, ``payment_events``, ``loan_changes``), that state
the same results as the Spark plans in plain SQL; the tests run both and
compare. These helpers spell the shared rules once.
"""

from __future__ import annotations

from ledgerlake.functions.dates import TIMESTAMP_PATTERN
from ledgerlake.functions.text import NUMBER_PATTERN, WHITESPACE_RANGES


def _re2_class() -> str:
    parts = []
    for lo, hi in WHITESPACE_RANGES:
        parts.append(f"\\x{{{lo:x}}}" if lo == hi else f"\\x{{{lo:x}}}-\\x{{{hi:x}}}")
    return "[" + "".join(parts) + "]"


WS = _re2_class()
NUMBER = NUMBER_PATTERN.removeprefix("^").removesuffix(r"\z")
TS = TIMESTAMP_PATTERN[1:-1]
# A JSON string literal, used to blank strings out before looking for tokens.
JSON_STRING = r'"(?:[^"\\]|\\.)*"'


def q(s: str) -> str:
    """SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


def trim(x: str) -> str:
    return f"regexp_replace({x}, {q('^' + WS + '+|' + WS + '+$')}, '', 'g')"


def number(x: str) -> str:
    """Double of trimmed number text, else NULL."""
    t = trim(x)
    return f"(CASE WHEN regexp_full_match({t}, {q(NUMBER)}) THEN TRY_CAST({t} AS DOUBLE) END)"


def is_number(x: str) -> str:
    return f"coalesce(regexp_full_match({trim(x)}, {q(NUMBER)}), false)"


def integer(x: str) -> str:
    t = trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


def money(x: str) -> str:
    return number(f"replace(replace({x}, '$', ''), ',', '')")


def origination_date(x: str) -> str:
    t = trim(x)
    months = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"

    def mk(y: str, m: str, d: str) -> str:
        return (f"TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST({y} AS INTEGER), TRY_CAST({m} AS INTEGER), "
                f"TRY_CAST({d} AS INTEGER)) AS DATE)")

    iso = "([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    named = "([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})"
    slash = "([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"

    def g(p: str, i: int) -> str:
        return f"regexp_extract({t}, {q('^' + p + '$')}, {i})"

    mon = f"list_position({months}, lower({g(named, 2)}))"
    return (f"(CASE WHEN regexp_full_match({t}, {q(iso)}) THEN {mk(g(iso, 1), g(iso, 2), g(iso, 3))} "
            f"WHEN regexp_full_match({t}, {q(named)}) THEN "
            f"(CASE WHEN {mon} > 0 THEN {mk(g(named, 3), mon, g(named, 1))} END) "
            f"WHEN regexp_full_match({t}, {q(slash)}) THEN {mk(g(slash, 3), g(slash, 1), g(slash, 2))} END)")


def timestamp_groups(t: str) -> str:
    """Struct of the timestamp pattern's groups g1..g11 in trimmed text ``t``."""
    names = ", ".join(q(f"g{i}") for i in range(1, 12))
    return f"regexp_extract({t}, {q('^' + TS + '$')}, [{names}])"


def utc_from_groups(t: str, g: str) -> str:
    """UTC timestamp from trimmed text ``t`` and its group struct ``g``; NULL when not a timestamp."""
    def num(i: int) -> str:
        return f"coalesce(TRY_CAST(nullif({g}.g{i}, '') AS INTEGER), 0)"

    local = (f"TRY_CAST(printf('%s-%s-%s %02d:%02d:%02d.%s', {g}.g1, {g}.g2, {g}.g3, {num(4)}, {num(5)}, "
             f"{num(6)}, rpad({g}.g7, 6, '0')) AS TIMESTAMP)")
    offset = f"(CASE WHEN {g}.g9 = '-' THEN -1 ELSE 1 END) * ({num(10)} * 60 + {num(11)})"
    return (f"(CASE WHEN regexp_full_match({t}, {q(TS)}) THEN "
            f"{local} - to_minutes(CAST({offset} AS BIGINT)) END)")


def repair_json(x: str) -> str:
    s = f"replace({trim(x)}, '\"\"', '\"')"
    s = f"(CASE WHEN starts_with({s}, '{{') THEN {s} ELSE '{{' || {s} END)"
    s = f"(CASE WHEN ends_with({s}, '}}') THEN {s} ELSE {s} || '}}' END)"
    return f"regexp_replace({s}, {q(',' + WS + '*}')}, '}}', 'g')"


def strict_object(x: str) -> str:
    """True when ``x`` is exactly one strict JSON object (no trailing commas, NaN or Infinity)."""
    blank = f"regexp_replace({x}, {q(JSON_STRING)}, '\"\"', 'g')"
    return (f"(CASE WHEN {x} IS NOT NULL AND json_valid({x}) THEN "
            f"json_type({x}) = 'OBJECT' "
            f"AND NOT regexp_matches({blank}, ',[ \\t\\n\\r]*[\\]}}]') "
            f"AND NOT regexp_matches({blank}, '(?i)(^|[^a-z0-9_.\"])(-?nan|-?infinity|-?inf)([^a-z0-9_]|$)') "
            f"ELSE false END)")


def last_value(obj: str, key: str, as_text: bool) -> str:
    """JSON text (or string value) of the last occurrence of ``key`` in object ``obj``."""
    keys = f"json_keys({obj})"
    pos = f"list_position(list_reverse({keys}), {q(key)})"
    vals = f"json_extract({obj}, '$.*')" if not as_text else f"json_extract_string({obj}, '$.*')"
    return f"(CASE WHEN {pos} > 0 THEN CAST(({vals})[len({keys}) - {pos} + 1] AS VARCHAR) END)"


def json_field(obj: str, path: str) -> str:
    """String value at ``path`` of valid JSON text; NULL when invalid, absent or null."""
    return f"(CASE WHEN {strict_object(obj)} THEN json_extract_string({obj}, {q(path)}) END)"
