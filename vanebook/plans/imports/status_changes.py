"""Merge status changes into the history, closing the open periods they supersede (SCD Type 2)."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from vanebook.functions.parsing import is_blank
from vanebook.operators.joins import as_of_join, prefilter_by_keys, anti_join
from vanebook.operators.latest import latest_per_key
from vanebook.operators.merge import union_by_name
from vanebook.plans.imports.keys import with_unused_keys
from vanebook.plans.imports.models import typed
from vanebook.sources.files import materialize
from vanebook.sources.layers import LayeredTable, append_revisions
from vanebook.sources.store import Warehouse
from vanebook.sources.tables import Tables

MERGED_HISTORY_TABLE = "merged_status_history"
_CHANGE_COLUMNS = ["object_id", "status_code", "valid_from"]


def extract_status_changes(imports: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the latest parseable, open-ended status import per registered object and ``valid_from``."""
    parsed = (
        imports.where((col("model") == "status") & is_blank(col("valid_to")))
        .select("import_id", *map(typed, _CHANGE_COLUMNS))
        .dropna()
    )
    return latest_per_key(parsed, ["object_id", "valid_from"], ["import_id"]).join(
        objects, "object_id", "left_semi"
    )


def get_changed_rows(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows to upsert: changes not yet in the history, and open rows closed at their object's next change."""
    inserts = anti_join(
        changes, prefilter_by_keys(history, changes, _CHANGE_COLUMNS), _CHANGE_COLUMNS
    ).select(
        lit("imported").alias("row_origin"),
        col("import_id").alias("row_id"),
        *_CHANGE_COLUMNS
    )
    is_open = col("valid_to").isNull()
    with_next_change = as_of_join(
        materialize(
            union_by_name(
                [history.where(is_open), inserts.withColumn("is_new", lit(True))]
            )
        ),
        changes.drop("status_code"),
        keys=["object_id"],
        time="valid_from",
        row_id=["row_origin", "row_id"],
        event_id="import_id",
        name="change",
        forward=True,
    )
    changed_rows = with_next_change.where(col("is_new") | col("change").isNotNull())
    return changed_rows.withColumn("valid_to", col("change.valid_from")).select(
        history.columns
    )


def get_merged_history_table(warehouse: Warehouse) -> LayeredTable:
    """Return the merged history table. Closing a row is the only update, so its closed version takes precedence."""
    deduplicate = partial(latest_per_key, order=["valid_to"])
    return LayeredTable(
        warehouse.table(MERGED_HISTORY_TABLE), ["row_origin", "row_id"], deduplicate
    )


def merge_status_changes(
    imports: DataFrame, statuses: DataFrame, objects: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Merge imported changes into the stored history, seeded from ``statuses`` if absent, and return it.

    Rows are keyed by ``row_origin`` (``stored`` or ``imported``) and their ID in that source. Only inserted or
    closed rows are written, and the merge is idempotent.
    """
    history = get_merged_history_table(warehouse)
    history.stored.create_if_absent(_to_history_schema(statuses))
    changes = materialize(extract_status_changes(imports, objects))
    history.add(
        get_changed_rows(
            materialize(history.read_keys(changes, ["object_id"])), changes
        )
    )
    return history.read()


def publish_status_changes(imports: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge imported changes into the warehouse's ``object_statuses`` table, which reports read, and return it.

    Inserted rows are assigned unused status IDs.
    """
    tables = Tables(warehouse.spark, warehouse.root)
    registry = tables.registry()
    changes = materialize(extract_status_changes(imports, registry["registry_objects"]))
    history = prefilter_by_keys(
        _to_history_schema(registry["object_statuses"]), changes, ["object_id"]
    )
    stored_id = when(col("row_origin") == "stored", col("row_id"))
    records = materialize(get_changed_rows(history, changes)).withColumns(
        {"model": lit("status"), "record_id": stored_id, "import_id": col("row_id")}
    )
    revisions = with_unused_keys(records, registry).selectExpr(
        "record_id AS status_id", *_CHANGE_COLUMNS, "valid_to"
    )
    append_revisions(
        warehouse.table("object_statuses"), "status_id", materialize(revisions)
    )
    return tables["object_statuses"]


def _to_history_schema(statuses: DataFrame) -> DataFrame:
    return statuses.selectExpr(
        "'stored' AS row_origin", "status_id AS row_id", *_CHANGE_COLUMNS, "valid_to"
    )
