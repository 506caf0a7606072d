"""A prefix-filtered similarity join of shingle sets that avoids materialising a Spark row per pair.

1. Identical sets are deduplicated to one representative.
2. Two similar sets must share a shingle in their rarest-first prefixes. Sets are partitioned into
   *cells* of bounded size by a blocking key, ``home``: the prefix shingle with the longest posting list.
3. A join on prefix shingles finds the cells in which a set has candidates.
4. Each *tile* (a pair of cells) applies the length, positional and suffix filters and verifies
   the remaining candidates. A pair of sets belongs to exactly one tile, so it is verified once.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from overbank.llm.components import connected_components
from overbank.llm.pair_filters import Tile
from overbank.operators.relational import join_skewed, prefilter_by_keys
from overbank.sources.workspace import Scratch

_SHINGLES_PER_SET = 64
_SET_FINGERPRINT_COLUMNS = ["size", "sum_high", "sum_low"]
_SPANNING_EDGES_SCHEMA = "set_id bigint, root bigint, links bigint"
_MULTIPLE_CLUSTERS = -1


class PrefixJoin:
    """Self-join of ``build_ordered_shingle_sets`` output. ``members`` has each row's ``set_id`` and ``copies`` count."""

    def __init__(
        self, sets: DataFrame, percent: int, cell_shingles: int, scratch: Scratch
    ):
        self._percent = percent
        self._cell_shingles = cell_shingles
        self._scratch = scratch
        sets = scratch.stage(sets.withColumn("row_id", monotonically_increasing_id()))
        self.members = scratch.stage(_assign_set_ids(sets))

        is_candidate = (col("row_id") == col("set_id")) & (col("prefix_length") > 0)
        representatives = self.members.where(is_candidate).select("set_id", "copies")
        shingle_sets = sets.select(
            col("row_id").alias("set_id"),
            "size",
            "prefix_length",
            "shingles",
            "frequencies",
        )
        self._sets = prefilter_by_keys(shingle_sets, representatives, "set_id").join(
            representatives, "set_id"
        )

        prefixes = scratch.stage(_explode_prefixes(self._sets))
        shared_shingles = prefixes.groupBy("shingle").count().where(col("count") > 1)
        self._postings = scratch.stage(
            join_skewed(prefixes, shared_shingles, ["shingle"])
        )
        blocking_key = F.max(struct("count", "shingle"))["shingle"].alias("home")
        self._cells = self._dealt_to_cells(
            self._postings.groupBy("set_id", "length").agg(blocking_key)
        )

    def pairs(self) -> DataFrame:
        """Return ``left_set``, ``right_set`` and ``jaccard`` for every similar pair."""
        return self._verify(
            self._visits(self._cells),
            _find_all_pairs,
            "left_set bigint, right_set bigint, jaccard double",
        )

    def counted_links(self) -> DataFrame:
        """Return spanning edges (``set_id``, ``root``) of the similarity graph. Sum ``links`` for a set's match count."""
        return self._scratch.stage(
            self._verify(
                self._visits(self._cells), _find_spanning_edges, _SPANNING_EDGES_SCHEMA
            )
        )

    def connecting_links(self) -> DataFrame:
        """Return spanning edges without match counts, avoiding an all-pairs comparison within large clusters.

        The first pass compares each cell only with itself and the first cell of its blocking key. Clusters
        that fill a cell then get dedicated cells, and the full join compares only sets in different clusters.
        """
        if self._cells.where(col("parts") > 1).isEmpty():
            return self.counted_links().drop("links")
        part, zero = col("part"), lit(0).cast("long")
        other_parts = when(part == 0, sequence(zero, col("parts") - 1)).otherwise(
            array(zero, part)
        )
        other_cells = explode(
            transform(other_parts, lambda other_part: xxhash64("home", other_part))
        )
        initial_edges = self._verify(
            _assign_tiles(self._cells.withColumn("other_cell", other_cells)),
            _find_spanning_edges,
            _SPANNING_EDGES_SCHEMA,
        )
        roots = connected_components(initial_edges.drop("links"), self._scratch).toDF(
            "set_id", "root"
        )

        first_pass_cols = {
            "known": coalesce("root", "set_id"),
            "old_cell": col("cell"),
            "anchor": xxhash64("home", zero),
        }
        labelled = self._cells.join(roots, "set_id", "left").withColumns(
            first_pass_cols
        )
        cluster_sizes = labelled.groupBy("known").agg(
            self._cells_filled().alias("filled")
        )
        blocking_key = (
            when(col("filled") >= 1, xxhash64("known"))
            .otherwise(col("home"))
            .alias("home")
        )
        cells = self._dealt_to_cells(
            join_skewed(labelled, cluster_sizes, ["known"]).select(
                "set_id", "length", blocking_key, *first_pass_cols
            )
        )
        assignments = self._visits(cells).join(
            cells.select("set_id", *first_pass_cols), "set_id"
        )
        return (
            self._verify(assignments, _find_spanning_edges, _SPANNING_EDGES_SCHEMA)
            .drop("links")
            .union(roots)
        )

    def _cells_filled(self) -> Column:
        return F.sum(col("length") + _SHINGLES_PER_SET) / self._cell_shingles

    def _dealt_to_cells(self, keyed_sets: DataFrame) -> DataFrame:
        cell_counts = keyed_sets.groupBy("home").agg(
            ceil(self._cells_filled()).alias("parts")
        )
        salted = join_skewed(keyed_sets, cell_counts, ["home"]).withColumn(
            "part", pmod(xxhash64("set_id"), "parts")
        )
        return self._scratch.stage(salted.withColumn("cell", xxhash64("home", "part")))

    def _visits(self, cells: DataFrame) -> DataFrame:
        """Assign each set to the tiles where it may have a match, pruning by per-cell min/max posting list stats."""
        postings = self._postings.drop("length").join(cells, "set_id")
        by_cell = postings.groupBy("shingle", col("cell").alias("other_cell"))
        bounds = (
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            F.max("remaining").alias("longest"),
        )
        if "known" in cells.columns:
            # Join at the cluster level first so that a large cluster is not joined with all of its own cells.
            cell_cluster = when(
                F.min("known") == F.max("known"), F.min("known")
            ).otherwise(_MULTIPLE_CLUSTERS)
            cell_stats = self._scratch.stage(
                by_cell.agg(*bounds, cell_cluster.alias("owner"))
            )
            candidate_clusters = postings.join(
                cell_stats.select("shingle", "owner").distinct(), "shingle"
            )
            candidates = candidate_clusters.where(col("owner") != col("known")).join(
                cell_stats, ["shingle", "owner"]
            )
        else:
            candidates = postings.join(by_cell.agg(*bounds), "shingle")
        size, percent = col("size"), self._percent
        length_filter = (100 * col("largest") >= percent * size) & (
            100 * size >= percent * col("smallest")
        )
        positional_filter = (100 + percent) * least(
            "remaining", "longest"
        ) >= percent * (size + col("smallest"))
        return _assign_tiles(candidates.where(length_filter & positional_filter))

    def _verify(
        self,
        assignments: DataFrame,
        tile_func: Callable[[pa.Table, Tile], pa.Table],
        schema: str,
    ) -> DataFrame:
        assignments = self._scratch.stage(assignments)
        percent = self._percent

        def verify_tile(sets: pa.Table) -> pa.Table:
            return tile_func(sets, Tile(sets, percent))

        tiles = prefilter_by_keys(self._sets, assignments, "set_id").join(
            assignments, "set_id"
        )
        return tiles.groupBy("low_cell", "high_cell").applyInArrow(verify_tile, schema)


def _assign_set_ids(sets: DataFrame) -> DataFrame:
    by_fingerprint = sets.where(col("size") > 0).groupBy(_SET_FINGERPRINT_COLUMNS)
    duplicates = by_fingerprint.agg(
        F.min("row_id").alias("set_id"), count("*").alias("copies")
    ).where(col("copies") > 1)
    members = join_skewed(
        sets.drop("shingles", "frequencies"),
        duplicates,
        _SET_FINGERPRINT_COLUMNS,
        "left",
    )
    return members.withColumn("set_id", coalesce("set_id", "row_id")).fillna(
        1, "copies"
    )


def _explode_prefixes(sets: DataFrame) -> DataFrame:
    """Return one row per prefix shingle. ``remaining`` counts that shingle and all later ones in its set."""
    prefix = posexplode(F.slice("shingles", 1, col("prefix_length").cast("int"))).alias(
        "place", "shingle"
    )
    postings = sets.select(
        "set_id", "size", F.size("shingles").cast("long").alias("length"), prefix
    )
    return postings.withColumn("remaining", col("length") - col("place")).drop("place")


def _assign_tiles(cell_pairs: DataFrame) -> DataFrame:
    low = least("cell", "other_cell")
    high = greatest("cell", "other_cell")
    return cell_pairs.select(
        "set_id", "cell", low.alias("low_cell"), high.alias("high_cell")
    ).distinct()


def _find_spanning_edges(sets: pa.Table, tile: Tile) -> pa.Table:
    """Return one row per matched set, not per pair: its tile-local cluster ``root`` and matching row count ``links``."""
    set_ids = sets["set_id"].to_numpy()
    copies = sets["copies"].to_numpy()
    roots = set_ids.copy()
    match_counts = np.zeros(len(sets), np.int64)
    for probe, matches, _ in tile.links():
        match_counts[probe] += copies[matches].sum()
        match_counts[matches] += copies[probe]
        roots_to_merge = np.unique(np.append(roots[matches], roots[probe]))
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    return pa.table({"set_id": set_ids, "root": roots, "links": match_counts}).filter(
        match_counts > 0
    )


def _find_all_pairs(sets: pa.Table, tile: Tile) -> pa.Table:
    pairs = [
        np.stack([np.full(len(matches), probe), matches, overlap])
        for probe, matches, overlap in tile.links()
    ]
    left, right, overlap = np.hstack([np.zeros((3, 0), np.int64), *pairs])
    set_ids = sets["set_id"].to_numpy()
    union_size = tile.size[left] + tile.size[right] - overlap
    return pa.table(
        {
            "left_set": set_ids[left],
            "right_set": set_ids[right],
            "jaccard": overlap / union_size,
        }
    )
