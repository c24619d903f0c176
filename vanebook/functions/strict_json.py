"""Strict JSON parsing built on Spark's variant type.

``from_json`` allows single quotes, accepts an object where an array is expected and cannot distinguish
a missing key from a null. Variants preserve these distinctions and keep parsing inside the JVM.
"""

from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    create_map,
    lit,
    octet_length,
    parse_json,
    schema_of_variant,
    struct,
    substr,
    substring_index,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from vanebook.functions.oversized_json import (
    MIN_PARSER_LIMIT,
    STRING_PREFIX,
    parse_texts,
)
from vanebook.session import ship_library

# Type names returned by ``schema_of_variant`` for a JSON null, string and integer.
NULL, STRING, INTEGER = "VOID", "STRING", "BIGINT"

_TEXT_COLUMN = "_json_text"

_JSON_TYPES = {
    NULL: "null",
    STRING: "string",
    INTEGER: "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
}


def with_json(df: DataFrame, name: str, text: Column, data_type: str) -> DataFrame:
    """Add column ``name`` containing ``text`` parsed as ``data_type``, whose leaf types should be variants.

    The column is a struct with two fields: ``is_json`` is true if the entire text is a single strict JSON
    value, and ``value`` is null unless that value also matches the requested schema. Duplicate keys
    resolve to the last value; Spark only supports this through a session config, which this function enables.
    There is no size or depth limit: long inputs that Spark rejects fall back to a Python parser.
    """
    spark = df.sparkSession
    ship_library(spark)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    for column, expr in [
        (_TEXT_COLUMN, text),
        *_build_parsing_steps(name, data_type, spark.sparkContext.applicationId),
    ]:
        df = df.withColumn(column, expr)
    return df.drop(_TEXT_COLUMN)


@cache
def _build_parsing_steps(
    name: str, data_type: str, application: str
) -> list[tuple[str, Column]]:
    """Build the (column name, expression) pairs that parse the JSON text.

    Cached because building them takes longer than running a small job. ``application`` is part of the
    cache key because a Python UDF is bound to the Spark application that created it.
    """
    text = col(_TEXT_COLUMN)
    schema = DataType.fromDDL(data_type.replace("VARIANT", "STRING"))
    # Spark's parser ignores anything after the first value. To detect trailing content, wrap the input as
    # [text, checksum]: the checksum is parsed as the second element only if nothing else follows the value.
    checksum = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    )
    is_json = try_variant_get(name, "$[1]", "bigint").eqNullSafe(checksum)
    parsed = struct(
        lit(True).alias("is_json"),
        try_variant_get(name, "$[0]", data_type).alias("value"),
    )

    @arrow_udf(StructType().add("value", schema))
    def parse_oversized(texts: pa.Array) -> pa.Array:
        return parse_texts(texts, schema)

    fallback = struct(
        text.isNotNull().alias("is_json"),
        _leaves_to_variants(text["value"], schema).alias("value"),
    )
    return [
        (name, wrapped),
        (name, when(is_json, parsed)),
        (
            _TEXT_COLUMN,
            when(col(name).isNull() & (octet_length(text) > MIN_PARSER_LIMIT), text),
        ),
        # Mark the UDF nondeterministic so Spark does not inline the first parse into its argument.
        (_TEXT_COLUMN, parse_oversized.asNondeterministic()(text)),
        (name, coalesce(name, fallback)),
    ]


def _leaves_to_variants(value: Column, schema: DataType) -> Column:
    match schema:
        case ArrayType():
            return transform(
                value, lambda item: _leaves_to_variants(item, schema.elementType)
            )
        case MapType():
            return transform_values(
                value, lambda _, member: _leaves_to_variants(member, schema.valueType)
            )
        case StructType():
            fields = (
                _leaves_to_variants(value[field.name], field.dataType).alias(field.name)
                for field in schema
            )
            return when(value.isNotNull(), struct(*fields))
    string_variant = substr(value, lit(2)).cast("variant")
    return when(value.startswith(STRING_PREFIX), string_variant).otherwise(
        parse_json(value)
    )


def json_type(value: Column) -> Column:
    """Return ``null``, ``string``, ``number``, ``boolean``, ``object`` or ``array``, or SQL null for a missing value."""
    type_map = create_map(
        *(lit(type_name) for pair in _JSON_TYPES.items() for type_name in pair)
    )
    return type_map[
        substring_index(substring_index(schema_of_variant(value), "<", 1), "(", 1)
    ]


def json_number(value: Column) -> Column:
    """Cast a JSON number to double. Return null for anything else, including quoted numbers."""
    return when(json_type(value) == "number", value.try_cast("double"))


def json_integer(value: Column, data_type: str = "bigint") -> Column:
    """Cast a JSON integer (no fraction or exponent) to ``data_type``. Return null for other values or on overflow."""
    return when(schema_of_variant(value) == INTEGER, value.try_cast(data_type))


def json_string(value: Column) -> Column:
    """Return the decoded text of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == STRING, value.try_cast("string"))
