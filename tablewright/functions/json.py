"""Column expressions for JSON text held in string columns.

JSON is parsed once per row into a VARIANT with ``try_parse_json``, which is strict:
single quotes, truncated text and duplicate keys give NULL instead of a guess.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON allows only these four characters as whitespace around a value.
_OBJECT_START = r"^[ \t\n\r]*\{"
_BLANK = r"^\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json_text(c) -> Column:
    """Strictly parsed VARIANT of the text, NULL when it is not valid JSON.

    The parser stops after the first value. Text after it shows when the text is read as the
    only element of an array and as the only field of an object.
    """
    text = _col(c)
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(in_array.isNotNull() & in_object.isNotNull(), F.try_parse_json(text))


def json_object_status(c, blank_is_missing: bool = True) -> Column:
    """Classify JSON text: 'missing', 'malformed', 'not_object' or 'ok'.

    'missing' is NULL text (and empty or blank text when ``blank_is_missing``);
    'malformed' is text that is not valid strict JSON; 'not_object' is valid JSON
    whose top-level value is not an object.
    """
    text = _col(c)
    missing = text.isNull()
    if blank_is_missing:
        missing = missing | text.rlike(_BLANK)
    return (
        F.when(missing, F.lit("missing"))
        .when(parse_json_text(text).isNull(), F.lit("malformed"))
        .when(~text.rlike(_OBJECT_START), F.lit("not_object"))
        .otherwise(F.lit("ok"))
    )


def json_object_fields(c, fields: list[str], blank_is_missing: bool = True) -> dict[str, Column]:
    """String values of top-level ``fields`` when the text is a strict JSON object.

    A field is NULL when it is absent, JSON null, or the text is not such an object.
    """
    text = _col(c)
    parsed = parse_json_text(text)
    is_object = json_object_status(text, blank_is_missing) == F.lit("ok")
    return {
        f: F.when(is_object, F.try_variant_get(parsed, f"$['{f}']", "string")) for f in fields
    }


def unwrap_localized(v: Column, path: str, key: str = "default") -> Column:
    """Unwrap a localized value inside a VARIANT.

    When the value at ``path`` is an object, take its ``key`` entry (NULL without one);
    when it is a string, take the string; anything else gives NULL.
    """
    inner = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(inner)
    return (
        F.when(kind.startswith("OBJECT"), F.try_variant_get(inner, f"$['{key}']", "string"))
        .when(kind == F.lit("STRING"), F.try_variant_get(inner, "$", "string"))
    )
