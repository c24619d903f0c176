"""Fallback parser for the rare JSON documents that exceed the limits of Spark's parser.

Spark treats very long strings, field names or numbers, and very deep nesting, as malformed input.
This parser is limited only by memory; running out of memory fails the task.
"""

import json
import re

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

# Spark's lowest parser limit (number length and nesting depth), minus a safety margin.
MIN_PARSER_LIMIT = 990

# String leaves are serialized as this prefix plus the decoded string; other leaves as short JSON text.
STRING_PREFIX = '"'

_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++|.', re.DOTALL)
_MAX_RETAINED_DEPTH = 8


class _RawNumber(str):
    """A JSON number preserved as its source text."""


def parse_texts(texts: pa.Array, schema: DataType) -> pa.Array:
    """Parse each text into a struct whose ``value`` matches ``schema`` with string leaves, or null if not strict JSON."""
    parsed = [text and _parse(text, schema) for text in texts.to_pylist()]
    return pa.array(parsed, pa.struct([("value", to_arrow_type(schema))]))


def _parse(text: str, schema: DataType) -> dict | None:
    try:
        try:
            value = _loads(text)
        except RecursionError:
            value = _loads(_prune_deep_values(text))
    except ValueError:
        return None
    return {"value": _conform_to_schema(value, schema)}


def _loads(text: str):
    def reject_constant(constant: str):
        raise ValueError(f"{constant} is not JSON")

    return json.loads(
        text,
        parse_int=_RawNumber,
        parse_float=_RawNumber,
        parse_constant=reject_constant,
    )


def _prune_deep_values(text: str) -> str:
    """Validate each deeply nested value and replace it with an empty array. No schema reads values at that depth."""
    stack = [[]]
    for token in _TOKEN_PATTERN.findall(text):
        if token in "[{":
            stack.append([])
        stack[-1].append(token)
        if token in "]}" and len(stack) > 1:
            value = "".join(stack.pop())
            if len(stack) > _MAX_RETAINED_DEPTH:
                _loads(value)
                value = "[]"
            stack[-1].append(value)
    if len(stack) > 1:
        raise ValueError("a bracket is never closed")
    return "".join(stack[0])


def _conform_to_schema(value, schema: DataType):
    match schema, value:
        case StringType(), _:
            return _serialize_leaf(value)
        case ArrayType(), list():
            return [_conform_to_schema(item, schema.elementType) for item in value]
        case StructType(), dict():
            return {
                field.name: _conform_to_schema(value[field.name], field.dataType)
                for field in schema
                if field.name in value
            }
        case MapType(), dict():
            return {
                _replace_lone_surrogates(key): _conform_to_schema(
                    member, schema.valueType
                )
                for key, member in value.items()
            }
    return None


def _serialize_leaf(value) -> str:
    match value:
        case _RawNumber():
            return (
                value
                if len(value) < MIN_PARSER_LIMIT
                else repr(float(value)).replace("inf", "1e999")
            )
        case str():
            return STRING_PREFIX + _replace_lone_surrogates(value)
        case list() | dict():
            return json.dumps(type(value)())
    return json.dumps(value)


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates with question marks, as Spark does."""
    return text.encode(errors="replace").decode()
