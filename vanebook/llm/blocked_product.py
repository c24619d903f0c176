"""Similarity self-join as a blocked product of the incidence matrix, with bounded tiles and lossless pruning.

1. Prefix filtering: with shingles sorted by ascending frequency, similar rows must share a prefix shingle (Bayardo
   et al., "Scaling Up All Pairs Similarity Search", 2007). Boilerplate is frequent, so it falls outside the prefixes.
2. Blocking: rows with similar prefixes form bounded blocks. A row is sent to a tile (a pair of blocks) only if the other
   block overlaps its prefix and passes the size filter. A large group of near-duplicates thus spans many tiles.
3. Each tile multiplies its blocks and emits a link count and one spanning forest edge per row, rather than all pairs.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from vanebook.llm.frames import get_shuffle_partitions, staged
from vanebook.llm.incidence import Incidence, find_component_roots
from vanebook.operators.components import connected_components
from vanebook.operators.joins import join_aggregate, prefilter_by_keys

# Groups with at most this many blocks are cheaper to multiply in full than in multiple passes.
FEW_PARTS = 4

# Fixed per-row overhead, in entries, which also caps the number of rows per block.
_ROW_WEIGHT = 256
_FOREST_SCHEMA = "node BIGINT, root BIGINT, links BIGINT"


@dataclass(frozen=True)
class BlockedProduct:
    """Links rows of ``matrix`` (``node``, ``copies``, ``size``, ``shingles``) with Jaccard similarity >= ``percent``.

    Results have one row per tile and linked ``node``, with its ``links`` count in that tile (including duplicates)
    and the ``root`` of its component in that tile.
    """

    matrix: DataFrame
    percent: int
    block_entries: int

    def all_links(self) -> DataFrame:
        """Find all links, counting each once per endpoint. A group of m distinct near-duplicates takes m^2 comparisons."""
        prefixes = self._prefixes()
        return self._links_among(prefixes, self._blocks(_assign_hubs(prefixes)))

    def spanning_links(self) -> DataFrame:
        """Find a subset of links with the same connected components. A group of near-duplicates takes linear work."""
        return self._spanning(self._prefixes())

    def _spanning(self, prefixes: DataFrame) -> DataFrame:
        """Find spanning links, starting with within-block comparisons for groups that span many blocks.

        This links most rows to a root, which represents them in the recursive pass over the remaining rows. Non-root
        rows are then compared only with rows in other components. Falls back to the full product unless non-root rows
        account for most of the cost; both paths produce the same components.
        """
        blocks = self._blocks(_assign_hubs(prefixes))
        large_groups = blocks.where(col("parts") > FEW_PARTS)
        total_cost = _estimate_tile_rows(blocks)
        if 2 * _estimate_tile_rows(large_groups) <= total_cost:
            return self._links_among(prefixes, blocks)
        intra_block_links = self._multiply_few(
            large_groups.select("node", "block", col("block").alias("partner"))
        )
        non_roots = intra_block_links.where("node != root").select("node")
        if (
            2 * _estimate_tile_rows(large_groups.join(non_roots, "node", "left_semi"))
            <= total_cost
        ):
            return self._links_among(prefixes, blocks)
        known_links = intra_block_links.union(
            self._spanning(prefixes.join(non_roots, "node", "left_anti"))
        )

        non_root_shingles = (
            prefixes.join(non_roots, "node", "left_semi").select("shingle").distinct()
        )
        entries = join_aggregate(prefixes, non_root_shingles, ["shingle"], "left_semi")
        entries = entries.join(
            connected_components(known_links, "node", "root"), "node", "left"
        )
        entries = staged(
            entries.withColumn("component", coalesce("component", "node")), "followed"
        )
        return known_links.union(self._links_across(entries))

    def _links_among(self, prefixes: DataFrame, blocks: DataFrame) -> DataFrame:
        entries = prefixes.join(blocks, "node").withColumn("component", col("node"))
        return self._multiply(self._tiles(entries, entries).distinct())

    def _links_across(self, entries: DataFrame) -> DataFrame:
        """Find links between components, skipping candidate pairs within each shingle's largest component."""
        entries = staged(
            _with_majority_component(entries, "shingle").where("components > 1"),
            "contested",
        )
        # Put minority rows in separate blocks; spreading them across all blocks would replicate every row to every tile.
        rows = _with_majority_component(_assign_hubs(entries, "component"), "hub")
        entries = entries.join(
            self._blocks(rows.withColumn("hub", xxhash64("hub", "in_majority"))), "node"
        )
        majority = entries.where("in_majority")
        minority = entries.where("NOT in_majority")
        tiles = (
            self._tiles(entries, minority)
            .union(self._tiles(minority, majority))
            .distinct()
        )
        return self._multiply_few(staged(tiles, "tiles"))

    def _prefixes(self) -> DataFrame:
        """Return each row's rarest shared shingles, dropping the frequent suffix that cannot meet the threshold alone."""
        entries = self.matrix.select("node", explode("shingles").alias("shingle"))
        sizes = self.matrix["node", "size"]
        shared = entries.join(
            staged(
                entries.groupBy("shingle").count().where("count > 1"), "frequencies"
            ),
            "shingle",
        )
        frequency_rank = row_number().over(
            Window.partitionBy("node").orderBy(desc("count"), desc("shingle"))
        )
        ranked = shared.withColumn("rank", frequency_rank.cast("long")).join(
            sizes, "node"
        )
        prefixes = ranked.where(f"100 * rank >= {self.percent} * size")
        return staged(prefixes.select("node", "size", "shingle", "rank"), "prefixes")

    def _blocks(self, rows: DataFrame) -> DataFrame:
        """Assign each ``node`` a ``block`` by hash-partitioning the rows of its ``hub`` into ``parts`` blocks."""
        block_counts = rows.groupBy("hub").agg(
            ceil(F.sum(col("size") + _ROW_WEIGHT) / self.block_entries).alias("parts")
        )
        block_id = xxhash64("hub", pmod(xxhash64("node"), col("parts")))
        return staged(
            join_aggregate(rows, block_counts, ["hub"]).select(
                "node", block_id.alias("block"), "parts"
            ),
            "blocks",
        )

    def _tiles(self, entries: DataFrame, others: DataFrame) -> DataFrame:
        """Pair each ``node`` and its ``block`` with every ``partner`` block in ``others`` that could yield a new link.

        The overlap of two rows is bounded by the rank of their rarest shared shingle in either row.
        """
        # Maximum size of a row that can match through this shingle, scaled by ``percent``.
        size_bound = (100 + self.percent) * col("rank") - self.percent * col("size")
        partner_stats = others.groupBy("shingle", col("block").alias("partner")).agg(
            F.min("size").alias("least_size"),
            F.max(size_bound).alias("most_reach"),
            when(F.min("component") == F.max("component"), F.min("component")).alias(
                "sole_component"
            ),
        )
        size_filter = (self.percent * col("least_size") <= size_bound) & (
            self.percent * col("size") <= col("most_reach")
        )
        is_cross_component = ~col("component").eqNullSafe(col("sole_component"))
        return (
            entries.join(partner_stats, "shingle")
            .where(size_filter & is_cross_component)
            .select("node", "block", "partner")
        )

    def _multiply(self, tiles: DataFrame) -> DataFrame:
        low = least("block", "partner").alias("low")
        high = greatest("block", "partner").alias("high")
        tile_rows = tiles.join(self.matrix, "node").select(
            "node", "copies", "shingles", "block", low, high
        )
        # Tiles are compute-heavy relative to their size, so set the partition count to prevent AQE coalescing.
        tile_rows = tile_rows.repartition(
            get_shuffle_partitions(tiles.sparkSession), "low", "high"
        )
        by_tile = tile_rows.groupBy("low", "high")
        percent = self.percent
        return staged(
            by_tile.applyInArrow(
                lambda tile: _build_tile_forest(tile, percent), _FOREST_SCHEMA
            ),
            "forest",
        )

    def _multiply_few(self, tiles: DataFrame) -> DataFrame:
        """Multiply materialized ``tiles`` that use a subset of the rows, filtering out the rest at scan time if possible."""
        return replace(
            self, matrix=prefilter_by_keys(self.matrix, tiles, ["node"])
        )._multiply(tiles)


def _assign_hubs(prefixes: DataFrame, *extra_cols: str) -> DataFrame:
    """Assign each row its most widely shared prefix shingle as ``hub``, dropping rows that share none."""
    shared = join_aggregate(
        prefixes, prefixes.groupBy("shingle").count().where("count > 1"), ["shingle"]
    )
    return shared.groupBy("node", "size", *extra_cols).agg(
        F.max(struct("count", "shingle"))["shingle"].alias("hub")
    )


def _with_majority_component(rows: DataFrame, key: str) -> DataFrame:
    """Add the number of ``components`` per ``key`` and an ``in_majority`` flag for rows in that key's largest one."""
    counts = rows.groupBy(key, "component").count().groupBy(key)
    largest = F.max(struct("count", "component"))["component"].alias("largest")
    joined = join_aggregate(
        rows, counts.agg(largest, count("*").alias("components")), [key]
    )
    return joined.withColumn("in_majority", col("component") == col("largest")).drop(
        "largest"
    )


def _estimate_tile_rows(blocks: DataFrame) -> int:
    """Estimate how many rows the full product would shuffle to tiles."""
    return blocks.agg(F.sum("parts")).first()[0] or 0


def _build_tile_forest(tile: pa.Table, percent: int) -> pa.Table:
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    rows, columns = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    left, right = (
        Incidence.from_arrow(tile["shingles"].take(side).combine_chunks())
        for side in (rows, columns)
    )
    adjacency = (100 + percent) * left.overlaps(right) >= percent * np.add.outer(
        left.sizes, right.sizes
    )
    src, dst = np.nonzero(
        np.triu(adjacency, 1) if tile["low"][0] == tile["high"][0] else adjacency
    )
    src, dst = rows[src], columns[dst]
    link_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    roots = nodes[find_component_roots(src, dst, len(tile))]
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": roots[has_links],
            "links": link_counts[has_links].astype(np.int64),
        }
    )
