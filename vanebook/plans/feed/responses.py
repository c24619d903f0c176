"""Validate feed responses and parse the valid ones into typed items."""

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    col,
    exists,
    expr,
    is_variant_null,
    posexplode_outer,
    struct,
    transform,
    when,
    zip_with,
)

from vanebook.functions.logic import all_of, any_of
from vanebook.functions.parsing import iso_time
from vanebook.functions.strict_json import json_integer, json_string, with_json
from vanebook.operators.merge import union_by_name

VALID = "sound"
RECORD_FIELDS = ["station_id", "data", "last_updated"]
ARRIVAL_ORDER = ["run_date", "response_id", "item_index"]

_FIELD_PARSERS = {
    "station_id": json_integer,
    "data": json_string,
    # No type check is needed: only a JSON string can match the timestamp format after the cast.
    "last_updated": lambda value: iso_time(value.try_cast("string")),
}
_NULLABLE_FIELDS = {"data", "last_updated"}


class Endpoint(NamedTuple):
    """An endpoint's expected response schema: a single object or an array of objects with the required keys."""

    name: str
    answers_array: bool
    keys: tuple[str, ...]

    @property
    def table(self) -> str:
        return f"{self.name}_responses"


ROSTER = Endpoint("roster", True, ("station_id",))
BULK = Endpoint("bulk", True, tuple(RECORD_FIELDS))
STATION = Endpoint("station", False, tuple(RECORD_FIELDS))


def validate(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Validate responses, adding ``endpoint``, ``verdict``, ``n_items`` and typed ``items`` (null if invalid).

    ``verdict`` is the first match among ``no_answer``, ``http_error``, ``not_json``, ``wrong_shape``,
    ``missing_key``, ``bad_type`` and ``sound`` (valid). One invalid item invalidates the whole response.
    """
    item_schema = (
        "STRUCT<" + ", ".join(f"{key}: VARIANT" for key in endpoint.keys) + ">"
    )
    body_schema = f"ARRAY<{item_schema}>" if endpoint.answers_array else item_schema
    parsed = with_json(
        responses, "json", expr("IF(http_status < 400, body, NULL)"), body_schema
    )
    typed_items, outcome = _build_validation_columns(endpoint)
    validated = parsed.withColumn("typed", typed_items).withColumn("outcome", outcome)
    # Predicate pushdown copies an expression into each filter on its result, which would re-parse the body
    # for every copy. Spark does not push filters through a generator, so wrap the outcome in one.
    validated = validated.selectExpr(
        f"'{endpoint.name}' AS endpoint", *responses.columns, "inline(array(outcome))"
    )
    return validated.withColumn("items", when(is_valid(), col("items")))


def validate_lists(roster: DataFrame, bulk: DataFrame) -> DataFrame:
    """Validate the roster and bulk responses and union the results."""
    return union_by_name([validate(bulk, BULK), validate(roster, ROSTER)])


def is_valid() -> Column:
    return col("verdict") == VALID


def is_from_endpoint(endpoint: Endpoint) -> Column:
    return col("endpoint") == endpoint.name


def explode_items(validated: DataFrame) -> DataFrame:
    """Explode valid responses into one row per item, with its index in the response."""
    exploded = validated.select(
        "response_id", posexplode_outer("items").alias("item_index", "item"), "run_date"
    )
    return exploded.where(col("item_index").isNotNull()).select(
        "response_id", "item_index", "run_date", "item.*"
    )


def extract_bulk_records(bulk: DataFrame) -> DataFrame:
    """Validate raw bulk responses and extract station records from the valid ones."""
    return explode_items(validate(bulk, BULK))


def get_invalid_responses(validated: DataFrame) -> DataFrame:
    """Return invalid responses in their raw form for quarantine, with ``verdict`` renamed to ``reason``."""
    return (
        validated.where(~is_valid())
        .drop("n_items", "items")
        .withColumnRenamed("verdict", "reason")
    )


def clear_valid_bodies(validated: DataFrame) -> DataFrame:
    """Null out bodies already parsed into ``items``, before the responses are materialized for reuse."""
    return validated.withColumn("body", when(~is_valid(), col("body")))


@cache
def _build_validation_columns(endpoint: Endpoint) -> tuple[Column, Column]:
    """Build the ``typed`` items expression from ``json``, and the validation outcome that depends on both columns."""
    status = col("http_status")
    value = col("json.value")
    raw_items = (
        value if endpoint.answers_array else when(value.isNotNull(), array(value))
    )

    def parse_item(raw: Column) -> Column:
        return struct(
            *(_FIELD_PARSERS[key](raw[key]).alias(key) for key in endpoint.keys)
        )

    def is_valid_item(raw: Column, item: Column) -> Column:
        return all_of(
            (
                item[key].isNotNull() | is_variant_null(raw[key])
                if key in _NULLABLE_FIELDS
                else item[key].isNotNull()
            )
            for key in endpoint.keys
        )

    verdict = (
        when(status.isNull(), "no_answer")
        .when(status >= 400, "http_error")
        .when(~col("json.is_json"), "not_json")
        .when(value.isNull(), "wrong_shape")
        .when(
            ~array_contains(zip_with(raw_items, "typed", is_valid_item), False), VALID
        )
        .when(
            exists(
                raw_items,
                lambda raw: any_of(raw[key].isNull() for key in endpoint.keys),
            ),
            "missing_key",
        )
        .otherwise("bad_type")
    )
    outcome = [
        verdict.alias("verdict"),
        array_size(raw_items).alias("n_items"),
        col("typed").alias("items"),
    ]
    return transform(raw_items, parse_item), struct(*outcome)
