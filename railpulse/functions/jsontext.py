"""Validity checks for JSON text and for topic message bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Parser options for the object check: standard JSON only, and a column that
# receives the text of any record the parser cannot read.
_STRICT = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_bad", "mode": "PERMISSIVE"}


def _one_value(t: Column) -> Column:
    # The text must read as exactly one element of an array and as exactly
    # one member of an object. Trailing content fails at least one of the
    # two: an early ']' breaks the object, an early '}' breaks the array,
    # and a second value adds an element or breaks the member.
    in_array = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"k":'), t, F.lit("}")))) == 1
    return F.coalesce(in_array & in_object, F.lit(False))


def _starts_object(t: Column) -> Column:
    return F.coalesce(t.rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def is_json_object(text) -> Column:
    """True when the text is exactly one standard JSON object, white space around it allowed.

    Two built-in parsers must agree: the element count rejects trailing
    content, and a strict record parse rejects single quotes, raw control
    characters and other non-standard forms, while accepting repeated keys.
    """
    t = _col(text)
    strict = F.from_json(t, "_bad string", _STRICT)["_bad"].isNull()
    return _one_value(t) & _starts_object(t) & strict


def is_json_array(text) -> Column:
    """True when the text is exactly one standard JSON array, with nothing after it."""
    t = _col(text)
    # The strict parser reads records, so the array is tested as the member of one.
    strict = F.from_json(F.concat(F.lit('{"k":'), t, F.lit("}")), "_bad string", _STRICT)["_bad"].isNull()
    return _one_value(t) & F.coalesce(t.rlike(r"^[ \t\r\n]*\["), F.lit(False)) & strict


def is_single_json_value(text) -> Column:
    """True when the text is exactly one standard JSON value of any kind."""
    t = _col(text)
    # Objects and arrays may repeat a key, which the last parser refuses.
    nested = F.coalesce(t.rlike(r"^[ \t\r\n]*[\[{]"), F.lit(False))
    return is_json_object(t) | is_json_array(t) | (_one_value(t) & ~nested & F.try_parse_json(t).isNotNull())


#: JSON text up to its next number; digits inside texts are passed over.
_TO_NUMBER = r'(?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+'


def text_fields(text, schema: StructType) -> Column:
    """The text fields of a JSON object, other values as their JSON text.

    A number keeps its digits as written: '1e2' stays '1e2'. Spark's parser
    would print it anew, so numbers are read as texts where there are any.
    Those inside a nested object or array are printed anew.
    """
    t = _col(text)
    plain = F.from_json(t, schema)
    exact = F.from_json(F.regexp_replace(t, rf"(?s)\G({_TO_NUMBER})(-?[0-9][0-9.eE+-]*+)", '$1"$2"'), schema)
    fields = [
        F.when(plain[f.name].rlike(r"^[\[{]"), plain[f.name]).otherwise(exact[f.name]).alias(f.name) for f in schema.fields
    ]
    return F.when(t.rlike(rf"(?s)^{_TO_NUMBER}[0-9-]"), F.struct(*fields)).otherwise(plain)


def reject_reason(value) -> Column:
    """Why a topic message cannot be landed, or NULL when it can.

    'encoding' for bytes that are not UTF-8, 'syntax' for a NULL, empty or
    unparseable value, 'not_object' for valid JSON that is not an object.
    """
    v = _col(value)
    text = v.cast("string")
    return (
        F.when(v.isNull(), F.lit("syntax"))
        .when(~F.is_valid_utf8(text), F.lit("encoding"))
        .when(is_json_object(text), F.lit(None).cast("string"))
        .when(is_single_json_value(text), F.lit("not_object"))
        .otherwise(F.lit("syntax"))
    )
