"""Exact similarity self-join of documents in the metric space of Jaccard distance.

Pivot documents partition a set of documents into Voronoi cells. By the triangle inequality, a
document can have a match in another cell only if that cell's pivot is at most twice the join radius
farther from it than its own. Documents within this bound are replicated to that cell, and large
cells are partitioned recursively. Each pair is then compared in exactly one region.

Unrelated texts all have a pairwise distance of nearly 1, so random pivots would replicate the whole
corpus to every cell. The first level therefore uses prefix and length filtering: two sets within
the radius must share one of their rarest shingles and have similar sizes. The first document with
such a shingle in a size band is a pivot, and a document is assigned only to those pivots' regions,
where its distance to the pivot is computed. Matching documents differ by at most the radius in that
distance, so a region is split at every wider gap, and only pairs within this bound are compared.

A region too dense for pivots to split is compared with its centroid. The sets near the centroid are
guaranteed to be linked, and form a core whose members are never compared with each other. The
remaining sets are compared with the whole region in tiles of bounded size. Pairs are never
materialized as rows.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.functions.graphs import connected_components
from ebbtide.functions.skew import salted_join, with_group_totals
from ebbtide.llm import arrays, shards

N_PIVOTS = 8
# Each level uses one bit of the ``guest_levels`` bitmask.
MAX_LEVELS = 63
# Split a region only if at most this fraction of its pairs would remain to be compared.
WORTHWHILE_SHARE = 0.75
# Minimum ratio between the upper and lower bounds of a size band.
BAND_RATIO = 1.25
# Floating-point tolerance, so that rounding never prunes a true match.
EPSILON = 1e-9
SLICE_MEMBERS = 1_024
PART_SHINGLES = 1_000_000
MATRIX_CELLS = 2**22

SET_SCHEMA = "doc_id long, n_shingles long, set_key binary, shingles array<long>, rarest array<long>"
LINK_SCHEMA = "doc_id long, root long, n_links long"


def similarity_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    count_links: bool = True,
    leaf_size: int = 32,
    part_size: int = 1_024,
    shard_bytes: int = shards.SHARD_BYTES,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in its
    connected component) and ``n_links`` (the number of directly linked documents). Text is split on
    ASCII whitespace, with A to Z lowercased; shingles are identified by 64-bit hashes. Regions over
    ``leaf_size`` are split by pivots, and a tile holds two parts of about ``part_size`` documents.
    These two and ``shard_bytes`` affect only performance. Disabling ``count_links`` omits
    ``n_links`` and finds the same components more cheaply when near-duplicates form large groups.

    A text with too few words yields one shingle. A null or blank text has no shingles and no links.
    Long texts are not truncated, and the ``min_percent`` threshold is inclusive.
    Rows with a null id are dropped, and duplicate ids keep the first text in byte order.
    Other columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent between 1 and 100"
        )
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    all_sets = shards.checkpoint_and_release(
        _build_shingle_sets(texts, shingle_words, min_percent, shard_bytes)
    )
    is_candidate = F.size("rarest") > 0

    # Deduplicate sets that differ only in globally unique shingles: one can represent the group.
    representatives = (
        all_sets.filter(is_candidate)
        .groupBy("set_key", "n_shingles", F.size("shingles").alias("n_shared"))
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_twins"))
        .checkpoint()
    )
    sets = shards.checkpoint_and_release(
        all_sets.filter(is_candidate)
        .drop("set_key")
        .join(representatives.select("doc_id", "n_twins"), "doc_id")
    )

    radius = 1 - min_percent / 100
    members = _split_regions_at_gaps(_first_regions(sets, min_percent), radius)
    members = _leaf_regions(members, sets, radius, leaf_size).checkpoint()
    cores = shards.checkpoint_and_release(
        _find_core_sets(members, sets, min_percent, part_size, count_links)
    )
    tiles = _tiles(members, cores, part_size)
    matches = shards.checkpoint_and_release(
        _join_tiles(tiles, sets, min_percent)
    ).unionByName(cores)
    links = matches.filter(F.col("root") < F.col("doc_id")).select("doc_id", "root")
    degrees = matches.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))

    n_shared = F.col("n_shared").cast("long")
    duplicates_match = 100 * n_shared >= min_percent * (
        2 * F.col("n_shingles") - n_shared
    )
    n_links = F.coalesce("n_links", F.lit(0)) + duplicates_match.cast("long") * (
        F.col("n_twins") - 1
    )
    components = (
        representatives.join(degrees, "doc_id", "left")
        .join(connected_components(links, "doc_id"), "doc_id", "left")
        .select(
            "set_key",
            F.coalesce("root", "doc_id").alias("root"),
            n_links.alias("n_links"),
        )
        .filter(F.col("n_links") > 0)
        .checkpoint()
    )
    count_cols = (
        [F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []
    )
    return (
        all_sets.filter(is_candidate)
        .join(components, "set_key", "left")
        .unionByName(all_sets.filter(~is_candidate), allowMissingColumns=True)
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "doc_id").alias("component_id"),
            *count_cols,
        )
    )


def _build_shingle_sets(
    texts: DataFrame, shingle_words: int, min_percent: int, shard_bytes: int
) -> DataFrame:
    """Compute each document's set size, potentially shared ``shingles`` and ``rarest`` prefix.

    If a match can lack at most k of a set's shingles, it must contain one of the k + 1 rarest.
    Globally unique shingles count towards that prefix length but are omitted from the output.
    ``set_key`` is a digest of the set's size and its retained shingles.
    """
    sharded, routing = shards.assign_shards(texts, shard_bytes)
    by_shard = sharded.groupBy("shard")

    def extract_distinct_shingles(shard_docs: pa.Table) -> tuple[np.ndarray, ...]:
        """Return the ids, the sorted hashes, and the row and hash index of every set element."""
        shard_docs, doc_ids = shards.sort_by_doc_id(shard_docs)
        is_first = arrays.run_start_mask(doc_ids)
        words = arrays.split_words(shard_docs["text"].filter(is_first), lower=True)
        n_words = np.diff(words.offsets)
        n_windows = np.maximum(n_words - shingle_words + 1, n_words > 0)
        starts = arrays.concat_ranges(words.offsets[:-1], n_windows)
        rows = np.repeat(np.arange(len(n_words)), n_windows)
        ends = np.minimum(starts + shingle_words, words.offsets[rows + 1])
        hashes = arrays.hash_windows(words.hashes, starts, ends)
        hashes, hash_idx = np.unique(hashes, return_inverse=True)
        entries = np.sort(rows << 32 | hash_idx)
        entries = entries[arrays.run_start_mask(entries)]
        return doc_ids[is_first], hashes, entries >> 32, entries & 0xFFFFFFFF

    def count_shingles(shard_docs: pa.Table) -> pa.Table:
        _, hashes, _, hash_idx = extract_distinct_shingles(shard_docs)
        return shards.pack_frequency_requests(
            shard_docs["shard"][0].as_py(), routing, hashes[hash_idx]
        )

    def build_shard_sets(shard_docs: pa.Table, responses: pa.Table) -> pa.Table:
        doc_ids, hashes, rows, hash_idx = extract_distinct_shingles(shard_docs)
        frequency = shards.read_answers(responses).astype(np.int64)
        # Sort by frequency, then by hash, so that shingle order is consistent across shards.
        hash_idx = (
            np.sort(rows << 40 | frequency[hash_idx] << 32 | hash_idx) & 0xFFFFFFFF
        )
        sizes = np.bincount(rows, minlength=len(doc_ids))
        max_missing = sizes * (100 - min_percent) // 100
        is_shared = frequency[hash_idx] > 0
        is_rarest = is_shared & (arrays.concat_ranges(0, sizes) <= max_missing[rows])
        n_rarest = np.bincount(rows[is_rarest], minlength=len(doc_ids))
        is_retained = is_shared & (n_rarest > 0)[rows]

        retained = hashes[hash_idx[is_retained]]
        rarest = hashes[hash_idx[is_rarest]]
        offsets = arrays.counts_to_offsets(
            np.bincount(rows[is_retained], minlength=len(doc_ids))
        )
        digests = [
            np.diff(np.cumsum(np.insert(terms, 0, 0))[offsets])
            for terms in (retained, arrays.mix64(retained))
        ]
        set_keys = np.column_stack([sizes.astype(np.uint64), *digests])
        return pa.table(
            {
                "doc_id": doc_ids,
                "n_shingles": sizes,
                "set_key": arrays.to_binary_array(
                    set_keys, np.arange(len(doc_ids) + 1)
                ),
                "shingles": pa.ListArray.from_arrays(offsets, retained.view(np.int64)),
                "rarest": pa.ListArray.from_arrays(
                    arrays.counts_to_offsets(n_rarest), rarest.view(np.int64)
                ),
            }
        )

    requests = by_shard.applyInArrow(count_shingles, shards.REQUEST_SCHEMA)
    responses = shards.answer_frequency_requests(requests, routing)
    return by_shard.cogroup(responses.groupBy("shard")).applyInArrow(
        build_shard_sets, SET_SCHEMA
    )


def _jaccard_distance_to(pivot: Column) -> Column:
    """Return the Jaccard distance to ``pivot``, rearranged to compute the intersection only once.

    Shingles omitted from the arrays are globally unique, so they count only towards the union.
    """
    size_sum = F.col("n_shingles") + pivot.n_shingles
    return 2 - size_sum / (
        size_sum - F.size(F.array_intersect("shingles", pivot.shingles))
    )


def _first_regions(sets: DataFrame, min_percent: int) -> DataFrame:
    """Assign each set to its pivots' regions and compute its ``distance`` to each pivot.

    A set's rarest shingles are indexed in its own size band, and in the band below if a match could
    be that small. A (shingle, band) key has a pivot if a set of that band shares it with another,
    so a long text that quotes many short ones is never compared with them. Two sets may share
    several regions, but are compared only where they have no ``earlier_pivots`` in common.
    """
    band_width = max(math.log(BAND_RATIO), 2 * math.log(100 / min_percent))

    def get_band(size: Column) -> Column:
        return F.floor(F.log(size) / band_width)

    size = F.col("n_shingles")
    bands = F.sequence(get_band(F.ceil(size * min_percent / 100)), get_band(size))
    postings = sets.select(
        "doc_id", size, "rarest", F.explode(bands).alias("band")
    ).select("doc_id", size, "band", F.explode("rarest").alias("shingle"))
    min_id_in_band = F.min(F.when(F.col("band") == get_band(size), F.col("doc_id")))
    # Checkpoint so that this side reads directly from a shuffle and Spark can split a skewed join.
    pivots = (
        postings.groupBy("shingle", "band")
        .agg(min_id_in_band.alias("pivot"), F.count("*").alias("n_sets"))
        .filter(F.col("pivot").isNotNull() & (F.col("n_sets") > 1))
        .checkpoint()
    )
    memberships = shards.checkpoint_and_release(
        postings.join(pivots, ["shingle", "band"])
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("pivot")).alias("pivots"))
        .select("*", F.posexplode("pivots").alias("place", "pivot"))
        .select(
            "doc_id",
            "pivot",
            F.slice("pivots", 1, F.col("place")).alias("earlier_pivots"),
        )
    )

    pivot_sets = sets.select(
        F.col("doc_id").alias("pivot"), F.struct(size, "shingles").alias("pivot_set")
    ).join(memberships.select("pivot").distinct(), "pivot", "left_semi")
    with_pivots = salted_join(
        memberships, pivot_sets, ["pivot"], "doc_id", "inner", SLICE_MEMBERS
    )
    is_pivot = F.col("doc_id") == F.col("pivot")
    distance = F.when(is_pivot, 0.0).otherwise(_jaccard_distance_to(F.col("pivot_set")))
    return shards.checkpoint_and_release(
        with_pivots.join(sets.select("doc_id", size, "shingles"), "doc_id").select(
            F.col("pivot").cast("string").alias("region"),
            "doc_id",
            size,
            distance.alias("distance"),
            "earlier_pivots",
            F.lit(0).cast("long").alias("guest_levels"),
        )
    )


def _split_regions_at_gaps(members: DataFrame, radius: float) -> DataFrame:
    """Split each region wherever consecutive pivot distances differ by more than the radius.

    No link can cross such a gap, and an isolated member has no match in that region. Gaps are found
    from the min and max of narrow distance buckets, which keeps each window partition small.
    """
    members = members.withColumn("ring", F.floor(F.col("distance") / max(radius, 0.01)))
    ring_window = Window.partitionBy("region").orderBy("ring")
    gap = F.col("nearest") - F.lag("farthest", default=0.0).over(ring_window)
    subregions = (
        members.groupBy("region", "ring")
        .agg(F.min("distance").alias("nearest"), F.max("distance").alias("farthest"))
        .withColumn("follows_gap", gap > radius + EPSILON)
        .select(
            "region", "ring", F.count_if("follows_gap").over(ring_window).alias("piece")
        )
        .checkpoint()
    )
    return (
        members.join(subregions, ["region", "ring"])
        .withColumn("region", F.concat_ws(":", "region", "piece"))
        .drop("ring", "piece")
        .checkpoint()
    )


def _leaf_regions(
    members: DataFrame, sets: DataFrame, radius: float, leaf_size: int
) -> DataFrame:
    """Repeatedly split large regions into Voronoi cells while that saves enough comparisons.

    Returns the leaf regions' members, with each region's ``size`` and ``volume`` (total shingles).
    """
    region_aggs = [F.count("*").alias("size"), F.sum("n_shingles").alias("volume")]
    regions = members.groupBy("region").agg(*region_aggs).checkpoint()
    all_members, leaves = [members], []
    for level in range(MAX_LEVELS):
        oversized = regions.filter(F.col("size") > leaf_size)
        if oversized.isEmpty():
            break
        to_split = members.join(
            oversized.select("region", F.col("size").alias("parent_size")), "region"
        )
        cells = shards.checkpoint_and_release(
            _assign_voronoi_cells(to_split, sets, radius, level)
        )
        remaining_pairs = F.sum(F.pow("size", 2)).over(Window.partitionBy("parent"))
        children = (
            cells.groupBy("parent", "parent_size", "region")
            .agg(*region_aggs)
            .withColumn("share_left", remaining_pairs / F.pow("parent_size", 2))
            .filter(F.col("share_left") <= WORTHWHILE_SHARE)
            .checkpoint()
        )
        parents = children.select(F.col("parent").alias("region"))
        leaves.append(regions.join(parents, "region", "left_anti"))
        members = cells.select(members.columns)
        regions = children.select(regions.columns)
        all_members.append(members)

    leaves = reduce(DataFrame.unionByName, leaves, regions).filter(F.col("size") > 1)
    return reduce(DataFrame.unionByName, all_members).join(leaves, "region")


def _assign_voronoi_cells(
    members: DataFrame, sets: DataFrame, radius: float, level: int
) -> DataFrame:
    """Assign each member to its nearest pivot and replicate it to earlier cells where it may match.

    Replication is one-way, so a cross-cell pair is compared once. Two replicas are never compared.
    """
    shingles = sets.select("doc_id", "shingles")
    doc_hash = F.xxhash64("doc_id", F.lit(level))
    pivots = (
        members.groupBy("region", F.pmod(doc_hash, F.lit(N_PIVOTS)).alias("cell"))
        .agg(F.min_by(F.struct("doc_id", "n_shingles"), doc_hash).alias("drawn"))
        .select("region", "cell", "drawn.*")
        .join(shingles, "doc_id")
        .groupBy("region")
        .agg(F.collect_list(F.struct("cell", "n_shingles", "shingles")).alias("pivots"))
        .withColumn("pivots", F.sort_array("pivots"))
        .checkpoint()
    )

    cell, nearest_cell = F.col("cell"), F.col("home")
    within_bound = F.col("distance") <= F.array_min("distances") + 2 * radius + EPSILON
    replica_bit = F.when(cell < nearest_cell, F.lit(1 << level).cast("long")).otherwise(
        0
    )
    return (
        members.join(shingles, "doc_id")
        .join(pivots, "region")
        .drop("distance")
        .withColumn("distances", F.transform("pivots", _jaccard_distance_to))
        .withColumn("home", F.array_position("distances", F.array_min("distances")) - 1)
        .select("*", F.posexplode_outer("distances").alias("cell", "distance"))
        .filter((cell <= nearest_cell) & within_bound)
        .select(
            F.col("region").alias("parent"),
            "parent_size",
            F.concat_ws("/", "region", "cell").alias("region"),
            "doc_id",
            "n_shingles",
            "distance",
            "earlier_pivots",
            F.col("guest_levels").bitwiseOR(replica_bit).alias("guest_levels"),
        )
    )


def _find_core_sets(
    members: DataFrame,
    sets: DataFrame,
    min_percent: int,
    part_size: int,
    count_links: bool,
) -> DataFrame:
    """Find the sets in large regions whose distance to the centroid guarantees they are linked.

    The centroid holds the shingles found in most of the sets, so it is under twice their mean size.
    Two sets share at least the centroid minus their missing shingles, and their union is at most
    the centroid plus their extra shingles. They are therefore linked if their combined deviation is
    within the centroid's ``allowance``. With ``count_links``, this holds for every pair in a core.
    Otherwise it need only hold between each set and the most central one, for a much larger core.

    Returns ``doc_id``, ``root`` (the core's smallest id) and ``n_links`` (the number of documents
    represented by the core's other sets).
    """
    # A set may belong to several regions, but can join only the core of the largest.
    assignments = (
        members.filter(F.col("size") > part_size)
        .groupBy("doc_id")
        .agg(F.max(F.struct("size", "region")).region.alias("region"))
    )
    if assignments.isEmpty():
        return members.sparkSession.createDataFrame([], LINK_SCHEMA).limit(0)

    assignments = with_group_totals(
        assignments, ["region"], "doc_id", {"n_sets": (F.sum, F.lit(1))}
    )
    region_sets = shards.checkpoint_and_release(
        sets.drop("rarest").join(assignments, "doc_id")
    )
    centroids = (
        region_sets.select("region", "n_sets", F.explode("shingles").alias("shingle"))
        .groupBy("region", "n_sets", "shingle")
        .count()
        .filter(2 * F.col("count") > F.col("n_sets"))
        .groupBy("region")
        .agg(
            F.collect_list("shingle").alias("centre"), F.count("*").alias("centre_size")
        )
    )
    n_missing = F.col("centre_size") - F.col("common")
    n_extra = F.col("n_shingles") - F.col("common")
    deviations = (
        salted_join(
            region_sets, centroids, ["region"], "doc_id", rows_per_slice=part_size
        )
        .withColumn("common", F.size(F.array_intersect("shingles", "centre")))
        .select(
            "region",
            "doc_id",
            "n_twins",
            (100 * n_missing + min_percent * n_extra).alias("deviation"),
            ((100 - min_percent) * F.col("centre_size")).alias("allowance"),
        )
        .checkpoint()
    )

    deviation = other_deviation = F.col("deviation")
    if not count_links:
        deviations = with_group_totals(
            deviations, ["region"], "doc_id", {"least": (F.min, deviation)}
        )
        other_deviation = F.col("least")
    core_sets = deviations.filter(deviation + other_deviation <= F.col("allowance"))
    core_aggs = {
        "root": (F.min, F.col("doc_id")),
        "n_documents": (F.sum, F.col("n_twins")),
    }
    return with_group_totals(core_sets, ["region"], "doc_id", core_aggs).select(
        "doc_id", "root", (F.col("n_documents") - F.col("n_twins")).alias("n_links")
    )


def _tiles(members: DataFrame, cores: DataFrame, part_size: int) -> DataFrame:
    """Hash-partition each region into parts and emit its members once per tile (pair of parts).

    The region's largest core occupies the last parts, which are never paired with each other. A set
    outside all cores uses its own id as its ``core``.
    """
    members = members.join(
        cores.select("doc_id", F.col("root").alias("core")), "doc_id", "left"
    )
    largest_cores = (
        members.filter(F.col("core").isNotNull())
        .groupBy("region", "core")
        .agg(F.count("*").alias("size"), F.sum("n_shingles").alias("volume"))
        .groupBy("region")
        .agg(F.max(F.struct("size", "volume", "core")).alias("largest"))
        .checkpoint()
    )

    def count_parts(size: Column, volume: Column) -> Column:
        return F.ceil(F.greatest(size / part_size, volume / PART_SHINGLES))

    core_size = F.coalesce("largest.size", F.lit(0))
    core_volume = F.coalesce("largest.volume", F.lit(0))
    n_core_parts = count_parts(core_size, core_volume)
    n_outer_parts = count_parts(
        F.col("size") - core_size, F.col("volume") - core_volume
    )
    in_core = F.col("core") == F.col("largest.core")
    doc_hash = F.xxhash64("doc_id")
    part = F.when(in_core, n_outer_parts + F.pmod(doc_hash, n_core_parts)).otherwise(
        F.pmod(doc_hash, n_outer_parts)
    )
    n_paired_parts = F.when(in_core, n_outer_parts).otherwise(
        n_outer_parts + n_core_parts
    )
    return (
        members.join(largest_cores, "region", "left")
        .filter(n_outer_parts > 0)
        .withColumn("other_part", F.explode(F.sequence(F.lit(0), n_paired_parts - 1)))
        .select(
            "region",
            F.least(part, "other_part").alias("low_part"),
            F.greatest(part, "other_part").alias("high_part"),
            part.alias("part"),
            "doc_id",
            F.coalesce("core", "doc_id").alias("core"),
            "distance",
            "earlier_pivots",
            "guest_levels",
        )
    )


def _join_tiles(tiles: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Verify each tile's candidate pairs, skipping those covered by a core or another region.

    Returns ``n_links`` and the tile-local component ``root`` for each linked set in each tile.
    """

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        doc_ids, sizes, doc_counts = (
            tile[name].to_numpy() for name in ("doc_id", "n_shingles", "n_twins")
        )
        left, right, linked = _find_candidate_pairs(tile, min_percent)
        # Drop sets with no candidate pairs, which may be most of the tile.
        row_mask = linked.any(axis=1)
        col_mask = linked.any(axis=0)
        left = left[row_mask]
        right = right[col_mask]
        linked = linked[row_mask][:, col_mask]
        overlaps = _intersection_sizes(tile["shingles"], left, right)
        linked &= 100 * overlaps >= min_percent * (
            sizes[left, None] + sizes[right] - overlaps
        )

        n_links = np.zeros(len(tile), np.int64)
        n_links[left], n_links[right] = (
            linked @ doc_counts[right],
            doc_counts[left] @ linked,
        )
        roots = np.arange(len(tile))
        for row in np.flatnonzero(linked.any(axis=1)):
            merge_mask = np.zeros(len(tile), bool)
            merge_mask[roots[right[linked[row]]]] = merge_mask[roots[left[row]]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
        result = {"doc_id": doc_ids, "root": doc_ids[roots], "n_links": n_links}
        return pa.table(result).filter(n_links > 0)

    return (
        tiles.join(sets.drop("rarest"), "doc_id")
        .groupBy("region", "low_part", "high_part")
        .applyInArrow(join_tile, LINK_SCHEMA)
    )


def _find_candidate_pairs(tile: pa.Table, min_percent: int) -> tuple[np.ndarray, ...]:
    """Return both parts' row indices and a mask of the candidate pairs assigned to this tile."""
    distances, sizes, replica_levels, cores, parts = (
        tile[name].to_numpy()
        for name in ("distance", "n_shingles", "guest_levels", "core", "part")
    )
    left = np.flatnonzero(parts == tile["low_part"][0].as_py())
    right = np.flatnonzero(parts == tile["high_part"][0].as_py())
    is_candidate = (
        np.abs(distances[left, None] - distances[right])
        <= 1 - min_percent / 100 + EPSILON
    )
    is_candidate &= 100 * sizes[left, None] >= min_percent * sizes[right]
    is_candidate &= 100 * sizes[right] >= min_percent * sizes[left, None]
    is_candidate &= replica_levels[left, None] & replica_levels[right] == 0
    is_candidate &= cores[left, None] != cores[right]
    if is_candidate.any():
        is_candidate &= _intersection_sizes(tile["earlier_pivots"], left, right) == 0
    return left, right, is_candidate


def _intersection_sizes(
    lists: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the values shared by each ``left`` and ``right`` list. Not valid for self-pairs."""
    if not len(left):
        return np.zeros((0, len(right)), np.int64)
    used = np.union1d(left, right)
    lists = lists.take(used)
    left = np.searchsorted(used, left)
    right = np.searchsorted(used, right)
    values = pc.list_flatten(lists).to_numpy()
    order = np.argsort(values)
    rows = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())[
        order
    ]
    is_run_start = arrays.run_start_mask(values[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = rows[is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    overlaps = np.zeros((len(left), len(right)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    chunk_size = MATRIX_CELLS // len(lists)
    for start in range(0, n_columns, chunk_size):
        low, high = np.searchsorted(columns, [start, start + chunk_size])
        incidence = np.zeros(
            (len(lists), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[rows[low:high], columns[low:high] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents using three-word shingles and a Jaccard similarity of at least 0.9."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return similarity_classes(docs, shingle_words=3, min_percent=90)
