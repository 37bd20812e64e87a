"""Strict JSON decoding into Spark's VARIANT type.

``try_parse_json`` stops after the first value, so ``{"a": 1} junk`` and two
JSON Lines would both pass as one object. Wrapping the text in brackets and
decoding it with ``from_json`` makes any trailing text a syntax error while
still decoding once, inside the JVM. Single quotes, NaN and leading zeros are
refused, as a standard JSON decoder does.

Events are decoded into a struct with one value per known field name: only those
fields are materialised, and a repeated key keeps its last value. Nearly all events
are flat objects of strings; they are decoded straight to text. The others go through
VARIANTs, which keep the JSON type so that a number is never mistaken for a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from agora.specs import ALL_FIELDS, EVENT_TYPES

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

EVENT_KEYS = ("type",) + ALL_FIELDS

# One whole JSON object whose values are all strings. No repetition gives back what it has read, so no text is read
# twice; plain characters are listed and not excluded, which matches them faster.
_SPACE = r"[ \t\r\n]*+"
_PLAIN = r"(?>[ !#-\[\]-\x{10ffff}]*)"
_ESCAPE = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
_STRING = f'"{_PLAIN}(?:{_ESCAPE}{_PLAIN})*+"'
_MEMBER = f"{_SPACE}{_STRING}{_SPACE}:{_SPACE}{_STRING}{_SPACE}"
ONLY_STRINGS = rf"^{_SPACE}\{{{_MEMBER}(?:,{_MEMBER})*+\}}{_SPACE}\z"


def _wrapped(text: Column, schema: str) -> Column:
    """The values in ``text`` as an array; NULL where it closes the array early and more text follows."""
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), schema, STRICT_JSON)
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", STRICT_JSON)["v"]
    return F.when(~text.contains("]") | field.isNotNull(), values)


def parse_strict(text: Column) -> Column:
    """The single JSON value in ``text`` as a VARIANT; NULL unless it is exactly one value.

    A JSON ``null`` gives a variant null (not SQL NULL), so it stays
    distinguishable from text that is not JSON.
    """
    arr = _wrapped(text, "array<variant>")
    return F.when(F.size(arr) == 1, F.get(arr, 0))


def parse_object(text: Column, keys: tuple[str, ...] = EVENT_KEYS) -> Column:
    """``text`` as a struct of VARIANTs, one per name in ``keys``.

    NULL unless the text is exactly one JSON object. Missing keys are NULL,
    JSON nulls are variant nulls, other keys are ignored.
    """
    schema = "array<struct<" + ", ".join(f"`{k}`: variant" for k in keys) + ">>"
    arr = _wrapped(text, schema)
    return F.when(F.size(arr) == 1, F.get(arr, 0))


def string_value(v: Column) -> Column:
    """The text of a VARIANT holding a JSON string; NULL for any other JSON type or NULL."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def string_fields(text: Column, keys: tuple[str, ...] = EVENT_KEYS) -> Column:
    """``text`` as a struct of texts, one per name in ``keys``; a field that isn't a JSON string is NULL.

    NULL unless the text is exactly one JSON object, as for :func:`parse_object`.
    """
    plain = F.from_json(text, "struct<" + ", ".join(f"`{k}`: string" for k in keys) + ">", STRICT_JSON)

    def texts(obj: Column) -> Column:
        return F.when(obj.isNotNull(), F.struct(*[string_value(obj[k]).alias(k) for k in keys]))

    # As an array's element the object is decoded once for all its fields.
    exact = F.get(F.transform(F.array(parse_object(text, keys)), texts), 0)
    return F.when(text.rlike(ONLY_STRINGS), plain).otherwise(exact)


def variant_type(v: Column) -> Column:
    """The top-level JSON type name: OBJECT, ARRAY, STRING, BIGINT, VOID, ..."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _path(name: str) -> str:
    return "$." + name if name.isidentifier() else f"$['{name}']"


def field_string(v: Column, name: str) -> Column:
    """Field ``name`` of a VARIANT object when it holds a JSON string, else NULL."""
    return string_value(F.try_variant_get(v, _path(name), "variant"))


def event_type(v: Column) -> Column:
    """The ``type`` field of a VARIANT object when it is a JSON string, else NULL."""
    return field_string(v, "type")


def is_event(v: Column) -> Column:
    """A VARIANT object whose string ``type`` is exactly one of the ten event types."""
    return F.coalesce(is_object(v) & event_type(v).isin(*EVENT_TYPES), F.lit(False))


def json_text(v: Column, source: Column) -> Column:
    """``source``, the text that ``v`` was decoded from; strings and nulls are written anew, with their quotes."""
    return F.when(variant_type(v).isin("STRING", "VOID"), F.to_json(v)).otherwise(F.coalesce(source, F.to_json(v)))
