"""Exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

Pairwise overlaps are `A @ A.T`, where A is the document-shingle incidence matrix. Most of that
product is pruned:

1. Columns with a single entry cannot contribute and are dropped, as are rows with too few remaining
   entries to reach the threshold at their size. Identical rows are deduplicated.
2. Rows with the same minimum hash form a family, which is split into tiles of bounded size. Each
   tile is multiplied with itself and includes a pivot row that connects the tiles of the family.
3. A row is multiplied with another tile only if their prefixes (rarest columns) overlap, they pass
   the size filter, and the matching rows are not yet connected. This covers all remaining links.

Tiles emit spanning forests instead of pairs, so a huge near-duplicate cluster takes linear work.
Counting links per row is optional because it cannot skip rows that are already connected.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from farelane.llm.arrays import (
    GOLDEN_GAMMA,
    Texts,
    Words,
    to_binary_array,
    to_list_array,
    mix64,
    sizes_to_offsets,
    get_segment_ids,
    concat_ranges,
    find_runs,
)
from farelane.llm.blocks import Block, DistributedHashCounter, Corpus, bucket_count
from farelane.llm.components import connected_components
from farelane.llm.runtime import BATCH_BYTES, store, materialize_and_count_rows
from farelane.operators.joins import broadcast_or_merge_hint, join_salted, join_skewed

# A low estimate, used only to size the buckets for counting column frequencies.
_BYTES_PER_SHINGLE = 5

_TILE_ENTRIES = 500_000
_MATMUL_BLOCK_COLUMNS = 2048

# Roles of rows in a tile's product, in order of priority when choosing a component root.
# Residents belong to the tile; visitors are rows from other tiles that probe it.
_PIVOT, _RESIDENT, _VISITOR = range(3)

_SIZE_FILTER_CONDITION = "host_size <= largest AND size <= host_largest"

_MATRIX_SCHEMA = (
    "row long, doc_id long, size long, digest binary, shared long, family long, rarest long, "
    "columns array<long>"
)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_rows: int = 512,
    block_bytes: int = BATCH_BYTES,
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents transitively linked by a Jaccard similarity of at least `threshold`.

    Each document is the set of its `shingle_words`-word shingles, after ASCII lowercasing. A
    shorter text is a single shingle. A null or blank text has an empty set and matches nothing.

    Returns, per input row, `doc_id`, `n_shingles`, `component_id` (the smallest id in the cluster;
    null only if all ids are null), `component_size` (row count) and `is_first`, which is true for
    exactly one row with that id. Rows are compared individually, even if they share an id or are
    identical. Other columns are ignored, and empty input gives an empty result.

    `count_links` adds `n_links`, the exact number of other rows that each row matches. Pairs are
    never shuffled, but the cost is quadratic in the number of distinct near-duplicates per cluster.
    """
    corpus = Corpus.of(docs.select("doc_id", "text"), block_bytes)
    return _build_clusters(
        corpus, _Join.of(shingle_words, threshold, tile_rows), count_links
    ).drop("row")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_rows: int = 512,
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Keep the rows that `cluster_near_duplicates` marks `is_first`, with the columns of `docs`."""
    corpus = Corpus.of(docs, block_bytes)
    clusters = _build_clusters(corpus, _Join.of(shingle_words, threshold, tile_rows))
    return corpus.without(clusters.filter(~col("is_first")))


@dataclass(frozen=True)
class _Join:
    """Similarity join parameters. The threshold is the exact fraction `above / below`."""

    shingle_words: int
    above: int
    below: int
    tile_rows: int

    @classmethod
    def of(cls, shingle_words: int, threshold: float, tile_rows: int) -> "_Join":
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "threshold must be in (0, 1], and shingle_words at least 1"
            )
        fraction = Fraction(threshold).limit_denominator(10**6)
        return cls(shingle_words, fraction.numerator, fraction.denominator, tile_rows)

    def linked(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return whether sets with the given sizes and overlap meet the Jaccard threshold."""
        return overlap * self.below >= (size + other_size - overlap) * self.above

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the maximum size of a match for a set of `size`, given at most `overlap`."""
        return (
            call_function("div", overlap * (self.above + self.below), lit(self.above))
            - size
        )

    def parts(self) -> Column:
        """Return an aggregate expression for the number of tiles a group must be split into."""
        load = greatest(count("*") / self.tile_rows, F.sum("shared") / _TILE_ENTRIES)
        return ceil(load).alias("parts")


def _build_clusters(
    corpus: Corpus, params: _Join, count_links: bool = False
) -> DataFrame:
    matrix = _build_incidence_matrix(corpus, params)
    sort_key = struct(col("doc_id").isNull().alias("anonymous"), "doc_id", "row")
    distinct_sets, n_sets = materialize_and_count_rows(
        matrix.filter(col("digest").isNotNull())
        .groupBy("digest", "size", "shared", "family", "rarest")
        .agg(F.min(sort_key).alias("first"), count("*").alias("copies"))
        .withColumn("row", col("first.row"))
    )
    labelled_sets = _cluster_within_families(matrix, distinct_sets, n_sets, params)
    roots, n_merged = connected_components(
        _find_cross_tile_edges(matrix, labelled_sets, n_sets, params)
    )

    sets_with_roots = store(
        join_skewed(
            labelled_sets, roots.toDF("label", "root"), "label", n_merged, "left"
        ).select("digest", "first", "copies", coalesce("root", "label").alias("root"))
    )
    clusters = sets_with_roots.groupBy("root").agg(
        F.min("first").alias("head"), F.sum("copies").alias("rows")
    )
    members = join_skewed(sets_with_roots, clusters, "root", n_sets, width=2).select(
        "digest", "head", "rows"
    )
    link_count_cols = []
    if count_links:
        link_counts = broadcast_or_merge_hint(
            _count_links(matrix, labelled_sets, n_sets, params), n_sets
        )
        members = store(members.join(link_counts, "digest"))
        link_count_cols = [coalesce("n_links", lit(0)).alias("n_links")]
    is_unmatched = col("head").isNull()
    return join_skewed(matrix, members, "digest", n_sets, "left", width=2).select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(is_unmatched, col("doc_id"))
        .otherwise(col("head.doc_id"))
        .alias("component_id"),
        coalesce("rows", lit(1)).alias("component_size"),
        (is_unmatched | (col("head.row") == col("row"))).alias("is_first"),
        *link_count_cols,
        "row",
    )


def _build_incidence_matrix(corpus: Corpus, params: _Join) -> DataFrame:
    """Materialize one row per document, with its `shared` columns sorted by ascending frequency.

    Rows that cannot reach the threshold have no columns and a null `digest`.
    """
    counter = DistributedHashCounter(
        bucket_count(corpus.text_bytes // _BYTES_PER_SHINGLE)
    )

    def request_frequencies(block: Block) -> pa.Table:
        return counter.ask(block, _hash_shingles(block, params.shingle_words)[1])

    def build_matrix_rows(block: Block, inbox: pa.Table) -> pa.Table:
        rows, columns = _hash_shingles(block, params.shingle_words)
        frequency = counter.totals(inbox, columns)
        sizes = np.bincount(rows, minlength=len(block.table))
        n_shared = np.bincount(rows[frequency > 1], minlength=len(sizes))
        n_shared *= params.linked(n_shared, sizes, n_shared)
        is_candidate = n_shared > 0

        shared_indices = np.flatnonzero(is_candidate[rows] & (frequency > 1))
        shared_indices = shared_indices[
            np.lexsort(
                (
                    columns[shared_indices],
                    frequency[shared_indices],
                    rows[shared_indices],
                )
            )
        ]
        offsets = sizes_to_offsets(n_shared)
        min_hash, min_frequency = np.zeros((2, len(sizes)), np.int64)
        entries = columns[shared_indices].view(np.int64)
        row_starts = offsets[:-1][is_candidate]
        min_hash[is_candidate] = np.minimum.reduceat(entries, row_starts)
        min_frequency[is_candidate] = frequency[shared_indices[row_starts]]
        return pa.table(
            {
                "row": block.row_numbers,
                "doc_id": block.table.column(0).cast(pa.int64()),
                "size": sizes,
                "digest": pc.if_else(
                    is_candidate, _compute_set_digests(columns, sizes), None
                ),
                "shared": n_shared,
                "family": min_hash,
                "rarest": min_frequency,
                "columns": to_list_array(entries, offsets),
            }
        )

    frequencies, _ = counter.repeats(
        corpus.map(request_frequencies, DistributedHashCounter.SCHEMA)
    )
    return store(corpus.receive(build_matrix_rows, _MATRIX_SCHEMA, frequencies))


def _hash_shingles(block: Block, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each document's distinct shingles, ordered by row."""
    words = Words.of(Texts.of(pc.ascii_lower(block.strings)))
    shingle_counts = np.maximum(
        words.counts - (shingle_words - 1), np.minimum(words.counts, 1)
    )
    rows = get_segment_ids(shingle_counts)
    lengths = np.minimum(words.counts, shingle_words)[rows]
    hashes = words.hash_runs(concat_ranges(words.offsets[:-1], shingle_counts), lengths)
    order = np.argsort(hashes + rows.astype(np.uint64) * GOLDEN_GAMMA)
    distinct_mask = np.zeros(len(rows), bool)
    distinct_mask[order[find_runs(hashes[order], rows[order])[0]]] = True
    return rows[distinct_mask], hashes[distinct_mask]


def _compute_set_digests(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Compute an order-independent 128-bit digest of each set."""
    prefix_sums = np.zeros((len(hashes) + 1, 2), np.uint64)
    np.cumsum(hashes, out=prefix_sums[1:, 0])
    np.cumsum(mix64(hashes), out=prefix_sums[1:, 1])
    return to_binary_array(
        np.diff(prefix_sums[sizes_to_offsets(sizes)], axis=0), np.arange(len(sizes) + 1)
    )


def _cluster_within_families(
    matrix: DataFrame, distinct_sets: DataFrame, n_sets: int, params: _Join
) -> DataFrame:
    """Assign each set a `tile` and a `label` for its connected component within its family."""
    # The row with the highest minimum shingle frequency has the fewest edits of its own.
    pivot = max_by("row", struct("rarest", "row")).alias("pivot")
    families = distinct_sets.groupBy("family").agg(
        params.parts(), pivot, count("*").alias("members")
    )
    tile = xxhash64("family", _row_salt())
    tiled = store(
        join_skewed(distinct_sets, families, "family", n_sets).withColumn("tile", tile)
    )
    non_singletons = tiled.filter("members > 1")
    residents = non_singletons.filter("row != pivot").select(
        "tile", "row", lit(_RESIDENT).alias("role")
    )
    pivots = (
        non_singletons.filter("row = pivot")
        .withColumn("part", _explode_salts())
        .select(
            xxhash64("family", "part").alias("tile"), "row", lit(_PIVOT).alias("role")
        )
    )
    assignments = residents.unionByName(pivots).withColumn("label", col("row"))
    labels = _multiply_tiles(
        matrix, assignments, 2 * n_sets, params, _build_spanning_forest, diagonal=True
    ).toDF("row", "label")
    labelled_sets = tiled.join(
        broadcast_or_merge_hint(store(labels), n_sets), "row", "left"
    )
    return store(labelled_sets.withColumn("label", coalesce("label", "row")))


def _find_cross_tile_edges(
    matrix: DataFrame, labelled_sets: DataFrame, n_sets: int, params: _Join
) -> DataFrame:
    """Return edges between component labels that preserve the connectivity of cross-tile links."""
    row_tiles = labelled_sets.select("row", "tile", "label")
    assignments, n_assignments = _assign_join_tiles(
        row_tiles,
        _find_candidate_tiles(_build_prefix_index(matrix, row_tiles, n_sets, params)),
        params,
    )
    return _multiply_tiles(
        matrix,
        assignments,
        n_assignments,
        params,
        _build_spanning_forest,
        diagonal=False,
    )


def _count_links(
    matrix: DataFrame, labelled_sets: DataFrame, n_sets: int, params: _Join
) -> DataFrame:
    """Compute `n_links` per `digest`: a row's own duplicates plus all copies of its matches.

    Rows probe only tiles with a lower id, so each pair is counted once.
    """
    row_tiles = labelled_sets.select("row", "tile", "label", "copies")
    prefix_index = _build_prefix_index(matrix, row_tiles, n_sets, params)
    tile_bounds, n_bounds = materialize_and_count_rows(
        _aggregate_tile_bounds(prefix_index)
    )
    candidates = (
        join_salted(prefix_index, tile_bounds, "column", n_bounds)
        .filter(f"{_SIZE_FILTER_CONDITION} AND host < tile")
        .select(col("host").alias("tile"), "row", "label", "copies", "shared")
        .distinct()
    )
    residents = row_tiles.withColumn("role", lit(_RESIDENT))
    within_tile_degrees = _multiply_tiles(
        matrix, residents, n_sets, params, _compute_degrees, diagonal=True
    )
    cross_tile_degrees = _multiply_tiles(
        matrix,
        *_assign_join_tiles(row_tiles, candidates, params),
        params,
        _compute_degrees,
        diagonal=False,
    )
    degrees = (
        within_tile_degrees.unionByName(cross_tile_degrees)
        .groupBy("a")
        .sum("b")
        .toDF("row", "partners")
    )
    n_links = col("copies") - 1 + coalesce("partners", lit(0))
    sets_with_degrees = labelled_sets.join(
        broadcast_or_merge_hint(store(degrees), n_sets), "row", "left"
    )
    return sets_with_degrees.select("digest", n_links.alias("n_links"))


def _assign_join_tiles(
    row_tiles: DataFrame, candidates: DataFrame, params: _Join
) -> tuple[DataFrame, int]:
    """Salt each tile's probe rows into bounded sub-tiles and replicate its residents to each."""
    candidates, n_candidates = materialize_and_count_rows(candidates)
    salt_counts = candidates.groupBy("tile").agg(params.parts())
    probe_rows = join_skewed(
        candidates.drop("shared"), salt_counts, "tile", n_candidates
    )
    return materialize_and_count_rows(
        row_tiles.join(broadcast_or_merge_hint(salt_counts, n_candidates), "tile")
        .withColumn("part", _explode_salts())
        .withColumn("role", lit(_RESIDENT))
        .unionByName(
            probe_rows.withColumns({"part": _row_salt(), "role": lit(_VISITOR)})
        )
        .withColumn("tile", xxhash64("tile", "part"))
        .drop("part", "parts")
    )


def _build_prefix_index(
    matrix: DataFrame, row_tiles: DataFrame, n_sets: int, params: _Join
) -> DataFrame:
    """Index each row by every column that could be the rarest one it shares with a match.

    Later prefix positions leave less possible overlap, lowering the maximum match size (`largest`).
    """
    min_overlap = call_function(
        "div", col("size") * params.above + params.below - 1, lit(params.below)
    )
    prefix = F.slice(
        "columns", 1, greatest(col("shared") - min_overlap + 1, lit(0)).cast("int")
    )
    rows = matrix.filter("shared > 0").select(
        "row", "size", "shared", prefix.alias("prefix")
    )
    entries = rows.join(broadcast_or_merge_hint(row_tiles, n_sets), "row").select(
        "*", posexplode("prefix").alias("skipped", "column")
    )
    max_match_size = params.largest_partner(col("size"), col("shared") - col("skipped"))
    return entries.withColumn("largest", max_match_size).drop("prefix", "skipped")


def _aggregate_tile_bounds(prefix_index: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate size bounds and any `extra_aggs` by column and tile (aliased as `host`)."""
    return prefix_index.groupBy("column", col("tile").alias("host")).agg(
        F.min("size").alias("host_size"),
        F.max("largest").alias("host_largest"),
        *extra_aggs,
    )


def _find_candidate_tiles(prefix_index: DataFrame) -> DataFrame:
    """Pair each row with every other `tile` it must be compared against.

    In each column, rows with the most frequent label do not probe; the other rows probe them.
    Rows outside a column's size bounds are filtered out before the join with that column's tiles,
    so texts that share boilerplate but fall below the threshold take linear work.
    """
    bounds = F.min("size").alias("host_size"), F.max("largest").alias("host_largest")
    label_stats = prefix_index.groupBy("column", "label").agg(
        count("*").alias("count"),
        F.min("size").alias("size"),
        F.max("largest").alias("largest"),
    )
    top_label = max_by("label", struct("count", "label")).alias("major")
    multi_label_columns, n_rows = materialize_and_count_rows(
        label_stats.groupBy("column")
        .agg(top_label, count("*").alias("labels"), *bounds)
        .filter("labels > 1 AND host_size <= host_largest")
        .drop("labels")
    )
    prefix_index = join_skewed(
        prefix_index, multi_label_columns, "column", n_rows, width=2
    )
    prefix_index = prefix_index.filter(_SIZE_FILTER_CONDITION).drop(
        "host_size", "host_largest"
    )
    has_top_label = col("label") == col("major")
    sole_label = when(F.min("label") == F.max("label"), F.min("label")).alias(
        "sole_label"
    )
    tile_bounds, n_rows = materialize_and_count_rows(
        _aggregate_tile_bounds(
            prefix_index, sole_label, bool_or(has_top_label).alias("stays_home")
        )
    )
    return (
        join_salted(
            prefix_index.filter(~has_top_label), tile_bounds, "column", n_rows, width=2
        )
        .filter(f"{_SIZE_FILTER_CONDITION} AND NOT sole_label <=> label")
        .filter("host < tile OR (host > tile AND stays_home)")
        .select(col("host").alias("tile"), "row", "label", "shared")
        .distinct()
    )


def _row_salt() -> Column:
    return pmod(xxhash64("row"), col("parts"))


def _explode_salts() -> Column:
    return explode(sequence(lit(0).cast("long"), col("parts") - 1))


def _multiply_tiles(
    matrix: DataFrame,
    assignments: DataFrame,
    n_assignments: int,
    params: _Join,
    summarize: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    diagonal: bool,
) -> DataFrame:
    """Summarize each tile's links: among its own rows if `diagonal`, else with its probe rows."""

    def multiply_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("role", "ascending"), ("label", "ascending")])
        sizes = tile["size"].to_numpy()
        n_residents = int(np.sum(tile["role"].to_numpy() != _VISITOR))
        left_from = 0 if diagonal else n_residents
        overlaps = count_overlaps(
            tile["columns"].combine_chunks(), left_from, n_residents
        )
        left, right = np.nonzero(
            params.linked(overlaps, sizes[left_from:, None], sizes[:n_residents])
        )
        return summarize(tile, left + left_from, right)

    rows = matrix.filter("shared > 0").select("row", "size", "columns")
    assigned_rows = rows.join(
        broadcast_or_merge_hint(assignments, n_assignments), "row"
    )
    return assigned_rows.groupBy("tile").applyInArrow(multiply_tile, "a long, b long")


def _build_spanning_forest(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Reduce the (`left`, `right`) links to a spanning forest of edges from label `a` to `b`."""
    labels = tile["label"].to_numpy()
    roots = _find_component_roots(left, right, len(tile))
    label_changed = labels != labels[roots]
    return pa.table({"a": labels[label_changed], "b": labels[roots[label_changed]]})


def _compute_degrees(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return each linked row `a` with its degree `b`, weighting each neighbour by its `copies`."""
    copies = tile["copies"].to_numpy()
    degrees = np.zeros(len(tile), np.int64)
    lower_triangle = left > right
    np.add.at(degrees, left[lower_triangle], copies[right[lower_triangle]])
    np.add.at(degrees, right[lower_triangle], copies[left[lower_triangle]])
    return pa.table({"a": tile["row"], "b": degrees}).filter(degrees > 0)


def count_overlaps(sets: pa.ListArray, left_from: int, right_until: int) -> np.ndarray:
    """Compute `A[left_from:] @ A[:right_until].T`, where `A` is the incidence matrix of `sets`.

    Columns are processed one dense block at a time. Only those shared by at least two sets are
    used, so a set's overlap with itself is not meaningful.
    """
    columns = sets.flatten().to_numpy()
    order = np.argsort(columns)
    rows = get_segment_ids(sets.value_lengths().to_numpy())[order]
    starts, lengths = find_runs(columns[order])
    on_left = np.maximum.reduceat(rows, starts) >= left_from
    is_shared = (
        (lengths > 1) & on_left & (np.minimum.reduceat(rows, starts) < right_until)
    )
    rows = rows[np.repeat(is_shared, lengths)]
    lengths = lengths[is_shared]
    column_ids = get_segment_ids(lengths)
    offsets = sizes_to_offsets(lengths)

    overlaps = np.zeros((len(sets) - left_from, right_until), np.int64)
    for block_start in range(0, len(lengths), _MATMUL_BLOCK_COLUMNS):
        block_end = min(block_start + _MATMUL_BLOCK_COLUMNS, len(lengths))
        entries = slice(offsets[block_start], offsets[block_end])
        dense = np.zeros((len(sets), block_end - block_start), np.float32)
        dense[rows[entries], column_ids[entries] - block_start] = 1
        overlaps += (dense[left_from:] @ dense[:right_until].T).astype(np.int64)
    return overlaps


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest node in each node's connected component, given (`left`, `right`) edges."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
