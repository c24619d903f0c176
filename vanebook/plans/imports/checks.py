"""Pre-load checks for database constraint violations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from vanebook.functions.parsing import is_blank
from vanebook.operators.constraints import key_conflicts, repeated_keys
from vanebook.operators.merge import union_by_name
from vanebook.plans.imports.models import MODELS, imported_keys, stored_keys, typed
from vanebook.sources.tables import Registry

_READING_KEY = ["station_id", "observed_at"]


def primary_key_check(imports: DataFrame, registry: Registry) -> DataFrame:
    """Return the keys a load would duplicate per model, plus a null key if any import's is missing or unparseable."""
    conflicts = key_conflicts(
        stored_keys(registry), imported_keys(imports), ["model", "record_id"]
    )
    return conflicts.withColumnRenamed("record_id", "key_value")


def check_unique(
    objects: DataFrame, imports: DataFrame, readings: DataFrame
) -> DataFrame:
    """Find duplicate object numbers across stored and imported rows, and duplicate (station, time) reading keys."""
    imported = imports.where(col("model") == "object").select(typed("object_number"))
    violations_by_rule = {
        "object_number": repeated_keys(
            objects.select("object_number").union(imported).toDF("key_id"), ["key_id"]
        ),
        "reading_key": repeated_keys(readings, _READING_KEY).toDF(
            "key_id", "key_time", "n_rows"
        ),
    }
    violations = union_by_name(
        df.withColumn("rule_name", lit(rule)) for rule, df in violations_by_rule.items()
    )
    return violations.select("rule_name", "key_id", "key_time", "n_rows")


def check_not_null(imports: DataFrame, readings: DataFrame) -> DataFrame:
    """Count missing values per model and required field, scanning each table once."""

    def count_missing(
        model: str, field: str, matches_model: Column, is_missing: Column
    ) -> Column:
        return struct(
            lit(model).alias("model"),
            lit(field).alias("field_name"),
            count_if(matches_model).alias("n_rows"),
            count_if(matches_model & is_missing).alias("n_absent"),
        )

    import_aggs = [
        count_missing(name, field, col("model") == name, is_blank(col(field)))
        for name, model in MODELS.items()
        for field in model.required
    ]
    reading_aggs = [
        count_missing("reading", field, lit(True), col(field).isNull())
        for field in _READING_KEY
    ]
    counts = union_by_name(
        df.agg(array(*aggs).alias("fields")).select(inline("fields"))
        for df, aggs in [(imports, import_aggs), (readings, reading_aggs)]
    )
    return counts.withColumn("passed", col("n_absent") == 0)
