"""Parse untrusted JSON objects into members, preserving each value's raw text.

Spark's JSON functions null out a whole document for one bad member, parse some numbers as doubles,
and never return a value's original text. Regexes preserve every character, so prices are rounded
from their full precision and rejected values can be stored verbatim.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 8259 grammar. All quantifiers are possessive to prevent backtracking.
_WHITESPACE = r"[ \t\n\r]*+"
_STRING = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"'
_SCALAR = rf"{_STRING}|-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+|true|false|null"
_NAME = rf"{_STRING}{_WHITESPACE}:{_WHITESPACE}"
# Matches up to and including the backslash of an unpaired surrogate, which encodes no character.
_LONE_SURROGATE = r"(?i)\G((?:[^\\]++|\\ud[89ab]..\\ud[c-f]..|\\(?!ud[89a-f]).)*+)\\"

# Maximum nesting depth the regexes support. The rare deeper documents are pruned first.
_MAX_DEPTH = 4


def _object(depth: int) -> str:
    return rf'\{{{_WHITESPACE}(?:{_NAME}{_value(depth - 1)}{_WHITESPACE}(?:,{_WHITESPACE}(?=")|(?=\}})))*+\}}'


def _value(depth: int) -> str:
    if not depth:
        return f"(?>{_SCALAR})"
    array_pattern = rf"\[{_WHITESPACE}(?:{_value(depth - 1)}{_WHITESPACE}(?:,{_WHITESPACE}(?!\])|(?=\])))*+\]"
    return f"(?>{_object(depth)}|{_SCALAR}|{array_pattern})"


def is_shallow_object(text: str) -> Column:
    """Check whether ``text`` is exactly one valid JSON object within the nesting depth limit."""
    return F.coalesce(
        F.col(text).rlike(rf"\A{_WHITESPACE}{_object(_MAX_DEPTH)}{_WHITESPACE}\z"),
        F.lit(False),
    )


def prune_deep_json(text: Column) -> Column:
    """Parse JSON that may exceed the regex depth limit, using a Python UDF as a fallback.

    For a valid object, return ``shallow`` (the object with its deepest containers emptied) and
    ``values`` (its unpruned member values). Both are null for other input. Only strings enclosed
    in braces are sent to the UDF.
    """
    result_type = pa.struct({"shallow": pa.string(), "values": pa.list_(pa.string())})

    @F.arrow_udf("shallow string, values array<string>")
    def prune_batch(payloads: pa.Array) -> pa.Array:
        encoded = payloads.dictionary_encode()
        results = pa.array(
            [*map(_validate_and_prune, encoded.dictionary.to_pylist()), (None, None)],
            result_type,
        )
        return results.take(encoded.indices.fill_null(len(results) - 1))

    trimmed = F.btrim(text, F.lit(" \t\n\r"))
    return prune_batch(F.when(trimmed.startswith("{") & trimmed.endswith("}"), trimmed))


def members(text: Column) -> Column:
    """Parse a valid, shallow JSON object into an array of member structs.

    Each has a decoded ``name``, an index (``place``) and a raw ``value``. For duplicate keys,
    only the last occurrence is kept.
    """

    def parse_member(member: Column, position: Column) -> Column:
        value = F.regexp_replace(member, rf"\A{_NAME}", "")
        name = _decode_json_string(F.regexp_extract(member, _STRING, 0))
        return F.struct(
            name.alias("name"), position.alias("place"), value.alias("value")
        )

    def deduplicate_by_name(sorted_members: Column) -> Column:
        return F.filter(
            sorted_members,
            lambda member, i: ~member["name"].eqNullSafe(
                F.get(sorted_members, i + 1)["name"]
            ),
        )

    raw_members = F.regexp_extract_all(text, F.lit(_NAME + _value(_MAX_DEPTH - 1)), 0)
    return F.transform(
        F.array(F.sort_array(F.transform(raw_members, parse_member))),
        deduplicate_by_name,
    )[0]


def extract_field(value_col: str, field_name: str) -> Column:
    """Extract the raw text of a field from a member's value, or null if it is missing.

    ``field_name`` must be ASCII. For duplicate keys, the last occurrence is used.
    """
    name_pattern = "".join(
        rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in field_name
    )
    value_pattern = _value(_MAX_DEPTH - 2)
    field_pattern = rf'"{name_pattern}"{_WHITESPACE}:{_WHITESPACE}({value_pattern})'
    object_pattern = rf"\A(?:[{{,]{_WHITESPACE}(?:{field_pattern}|{_NAME}{value_pattern}){_WHITESPACE})*+"
    return F.nullif(F.regexp_extract(value_col, object_pattern, 1), F.lit(""))


def json_type(value: Column | str) -> Column:
    """Return 'object', 'array', 'string', 'boolean', 'null' or 'number', or null if missing."""
    type_by_first_char = F.expr(
        """map('{', 'object', '[', 'array', '"', 'string', 't', 'boolean', 'f', 'boolean',
               'n', 'null')"""
    )
    first_char = F.substring(value, 1, 1)
    return F.when(
        first_char.isNotNull(),
        F.coalesce(F.try_element_at(type_by_first_char, first_char), F.lit("number")),
    )


def _decode_json_string(json_string: Column) -> Column:
    """Decode a JSON string, leaving unpaired surrogates escaped so keys stay distinct."""
    escaped = F.regexp_replace(json_string, _LONE_SURROGATE, r"$1\\\\")
    unquoted = F.substring(json_string, F.lit(2), F.length(json_string) - 2)
    return F.when(
        json_string.contains("\\"), F.get_json_object(escaped, "$")
    ).otherwise(unquoted)


def _validate_and_prune(text: str) -> tuple[str | None, list[str] | None]:
    """Validate JSON containers innermost first, and empty those nested too deeply."""
    container_pattern = re.compile(_value(_MAX_DEPTH))
    stack: list[list[str]] = [[]]
    values, value_start = [], None
    for token_match in re.finditer(rf'{_STRING}|[^"{{}}\[\]:,]++|.', text):
        token = token_match[0]
        if token == '"':
            return None, None
        if len(stack) == 2 and token == ":":
            value_start = token_match.end()
        elif len(stack) == 2 and token in (",", "}"):
            values.append(text[value_start : token_match.start()].strip(" \t\n\r"))
        if token in ("{", "["):
            stack.append([])
        stack[-1].append(token)
        if token in ("}", "]"):
            container_text = "".join(stack.pop())
            if not stack or not container_pattern.fullmatch(container_text):
                return None, None
            stack[-1].append(
                container_text if len(stack) < _MAX_DEPTH else container_text[0] + token
            )
    if [len(tokens) for tokens in stack] != [1]:
        return None, None
    return stack[0][0], values
