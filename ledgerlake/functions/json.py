"""JSON column expressions: textual repair, strict validation and flattening."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import NUMBER_PATTERN, WS_CLASS, trim_ws

BORROWER_FIELDS = ["credit_score", "employment", "annual_income", "years_employed"]

# Every field is read as text first so that numbers, numeric strings and
# wrong types can be told apart by the conversion rules below.
_BORROWER_ARRAY = "array<struct<" + ",".join(f"{f}:string" for f in [*BORROWER_FIELDS, "_end"]) + ">>"

# Strict JSON: double-quoted strings only, no NaN or Infinity, no comments.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}

PAYMENT_METHOD_SCHEMA = "struct<type:string,details:struct<last_four:string,bank:string>>"
METADATA_SCHEMA = "struct<source:string,user_agent:string>"


def repair_json(c: Column) -> Column:
    """Textual repair of borrower JSON, in order.

    Trim; replace each ``""`` with ``"``; prepend ``{`` unless present; append
    ``}`` unless present; delete every comma followed only by white space up
    to a ``}``. Blank text becomes ``{}``. NULL stays NULL.
    """
    s = F.replace(trim_ws(c), F.lit('""'), F.lit('"'))
    s = F.when(s.startswith("{"), s).otherwise(F.concat(F.lit("{"), s))
    s = F.when(s.endswith("}"), s).otherwise(F.concat(s, F.lit("}")))
    return F.regexp_replace(s, f",{WS_CLASS}*\\}}", "}")


def parse_borrower(repaired: Column) -> Column:
    """Parsed borrower object as text fields, in an array that an end mark closes.

    The text is put into an array before an object that marks the end. Only
    when the mark comes second was the text exactly one strict JSON object:
    trailing text hides the mark and a further object moves it. A repeated key
    keeps its last value.
    """
    return F.from_json(F.concat(F.lit("["), repaired, F.lit(',{"_end":"1"}]')), _BORROWER_ARRAY, STRICT_JSON)


def borrower_valid(parsed: Column) -> Column:
    """True when the repaired text was exactly one strict JSON object."""
    return F.coalesce((F.size(parsed) == 2) & (F.try_element_at(parsed, F.lit(2))["_end"] == "1"), F.lit(False))


def _json_number(text: Column) -> Column:
    """Double of a JSON number or numeric string (decimal number form, untrimmed)."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def _rounded_int(text: Column) -> Column:
    """Nearest int with halves away from zero; NULL when not a number or out of int range."""
    v = F.round(_json_number(text), 0)
    return F.when(v.between(-2147483648.0, 2147483647.0), v.cast("int"))


def borrower_columns(parsed: Column) -> dict[str, Column]:
    """Typed borrower fields plus ``convertible`` from a parsed borrower object.

    credit_score and years_employed round to int; annual_income is a double;
    employment is kept as text. ``convertible`` is false when a present value
    cannot be converted (for example ``"86,827"``, ``true`` or an object).
    """
    obj = F.element_at(parsed, 1)
    score_t, emp_t, income_t, years_t = (obj[f] for f in BORROWER_FIELDS)
    score, income, years = _rounded_int(score_t), _json_number(income_t), _rounded_int(years_t)
    convertible = ((score_t.isNull() | score.isNotNull())
                   & (income_t.isNull() | income.isNotNull())
                   & (years_t.isNull() | years.isNotNull()))
    return {
        "credit_score": score,
        "employment": emp_t,
        "annual_income": income,
        "years_employed": years,
        "convertible": convertible,
    }


def _as_written(c: Column, key: str, value: Column) -> Column:
    """``value`` of ``key`` in the JSON text ``c``, a number with the digits that the text has.

    The parser turns 1.50 into 1.5. Only a value that looks like a number and
    isn't found as the key's quoted text is looked up in the JSON text again.
    """
    quoted = [F.contains(c, F.concat(F.lit(f'"{key}":{space}"'), value, F.lit('"'))) for space in ("", " ")]
    written = F.regexp_extract_all(c, F.lit(f'"{key}"\\s*:\\s*("?-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda x: F.ltrim(x, F.lit('"')).try_cast("double") == value.try_cast("double"))
    last = F.try_element_at(same, F.lit(-1))
    return (F.when(value.rlike("^-?[0-9]") & ~quoted[0] & ~quoted[1] & ~last.startswith('"'), last)
            .otherwise(value))


def parse_payment_method(c: Column) -> Column:
    """What ``flatten_payment_method`` takes from a payment_method JSON text."""
    return F.from_json(c, PAYMENT_METHOD_SCHEMA)


def parse_metadata(c: Column) -> Column:
    """What ``flatten_metadata`` takes from a metadata JSON text."""
    return F.from_json(c, METADATA_SCHEMA)


def flatten_payment_method(c: Column, parsed: Column | None = None) -> dict[str, Column]:
    """type, details.last_four and details.bank of a payment_method JSON text.

    Each field parses the text anew, unless ``parsed`` is a column that holds ``parse_payment_method`` of it.
    """
    pm = parse_payment_method(c) if parsed is None else parsed
    return {
        "payment_method_type": _as_written(c, "type", pm["type"]),
        "payment_last_four": _as_written(c, "last_four", pm["details"]["last_four"]),
        "payment_bank": _as_written(c, "bank", pm["details"]["bank"]),
    }


def flatten_metadata(c: Column, parsed: Column | None = None) -> dict[str, Column]:
    """source and user_agent of a payment metadata JSON text; ``parsed`` may hold ``parse_metadata`` of it."""
    md = parse_metadata(c) if parsed is None else parsed
    return {name: _as_written(c, name, md[name]) for name in ("source", "user_agent")}
