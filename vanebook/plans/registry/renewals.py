"""Renewal chains: sequences of consecutive plans with no gap between them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    date_add,
    get,
    inline,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from vanebook.functions.arrays import bit_length, count_at_most
from vanebook.functions.times import truncate_to_day


def build_renewal_chains(plans: DataFrame) -> DataFrame:
    """Return every plan with its predecessor, the root of its chain and the number of renewals since the root.

    A plan renews the same object's plan that ended the day before it starts. Ties go to the highest ``plan_id``.
    """
    plan_starts = plans.select(
        "plan_id", "object_id", truncate_to_day("valid_from").alias("day")
    )
    return plan_starts.join(
        _build_chains_by_start_day(plans), ["object_id", "day"], "left"
    ).select(
        "plan_id",
        "previous_plan_id",
        coalesce("root_plan_id", "plan_id").alias("root_plan_id"),
        coalesce("chain_from", "day").alias("chain_from"),
        coalesce("n_renewals", lit(0)).alias("n_renewals"),
    )


def _build_chains_by_start_day(plans: DataFrame) -> DataFrame:
    """Build a lookup from ``object_id`` and ``day`` to the chain that a plan starting that day would continue.

    Plans starting on the same day share a chain, so an object has at most one link per calendar day
    regardless of its plan count. This bound allows resolving its links in a single array, without iterative joins.
    """
    first_day = truncate_to_day("valid_from")
    last_day = truncate_to_day("valid_to")
    links_by_object = (
        plans.where(first_day <= last_day)
        .groupBy("object_id", date_add(last_day, 1).alias("day"))
        .agg(
            F.max("plan_id").alias("plan_id"),
            max_by(first_day, "plan_id").alias("started"),
        )
        .groupBy("object_id")
        .agg(
            sort_array(collect_list(struct("day", "plan_id", "started"))).alias("links")
        )
    )
    links = col("links")

    def build_chain_record(link: Column, root_pointer: Column) -> Column:
        root = get(links, root_pointer["to"])
        return struct(
            link["day"].alias("day"),
            link["plan_id"].alias("previous_plan_id"),
            root["plan_id"].alias("root_plan_id"),
            root["started"].alias("chain_from"),
            (root_pointer["length"] + 1).alias("n_renewals"),
        )

    return links_by_object.select(
        "object_id",
        inline(zip_with(links, _find_chain_roots(links), build_chain_record)),
    )


def _find_chain_roots(links: Column) -> Column:
    """Find each link's root index and distance from the root using pointer jumping (path doubling)."""

    def make_pointer(target_index: Column, distance: Column) -> Column:
        return struct(target_index.alias("to"), distance.alias("length"))

    def init_pointer(link: Column, index: Column) -> Column:
        parent_index = count_at_most(links, link["started"], key=lambda x: x["day"]) - 1
        has_parent = get(links, parent_index)["day"] == link["started"]
        return when(has_parent, make_pointer(parent_index, lit(1))).otherwise(
            make_pointer(index, lit(0))
        )

    def jump_pointers(pointers: Column, _: Column) -> Column:
        def advance_pointer(pointer: Column) -> Column:
            next_pointer = get(pointers, pointer["to"])
            return make_pointer(
                next_pointer["to"], pointer["length"] + next_pointer["length"]
            )

        return transform(pointers, advance_pointer)

    return aggregate(
        sequence(lit(1), bit_length(size(links))),
        transform(links, init_pointer),
        jump_pointers,
    )
