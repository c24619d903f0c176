"""Parse and profile the records' ``data`` payload, which is usually, but not always, a JSON object of measures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode_outer,
    lit,
    when,
)

from vanebook.functions.strict_json import (
    json_integer,
    json_number,
    json_type,
    with_json,
)

MEASURE_PARSERS = {
    "temperature": json_number,
    "humidity": lambda value: json_integer(value, "int"),
    "wind_speed": json_number,
    "precipitation": json_number,
}


def with_measures(df: DataFrame) -> DataFrame:
    """Parse ``data`` into an ``is_object`` flag and measure columns. Missing or non-numeric measures are null."""
    fields_ddl = ", ".join(f"{name}: VARIANT" for name in MEASURE_PARSERS)
    payload = col("json.value")
    measures = {name: parse(payload[name]) for name, parse in MEASURE_PARSERS.items()}
    parsed_df = with_json(df, "json", col("data"), f"STRUCT<{fields_ddl}>")
    return parsed_df.withColumns({"is_object": payload.isNotNull(), **measures}).drop(
        "json"
    )


def profile_fields(records_df: DataFrame) -> DataFrame:
    """Return record and station counts and the first and last run for each top-level payload field and JSON type.

    Payloads that are not JSON objects are counted under the path ``$``, as ``absent`` or ``not_object``.
    """
    payload = col("json.value")
    non_object_type = when(
        payload.isNull(), when(col("data").isNull(), "absent").otherwise("not_object")
    )
    return (
        with_json(records_df, "json", col("data"), "MAP<STRING, VARIANT>")
        .withColumns({"no_object": non_object_type, "payload": payload})
        .select("station_id", "run_date", "no_object", explode_outer("payload"))
        .where(col("key").isNotNull() | col("no_object").isNotNull())
        .withColumn("field_path", concat_ws(".", lit("$"), "key"))
        .withColumn("json_type", coalesce("no_object", json_type(col("value"))))
        .groupBy("field_path", "json_type")
        .agg(
            count("*").alias("n_records"),
            count_distinct("station_id").alias("n_stations"),
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
        )
    )
