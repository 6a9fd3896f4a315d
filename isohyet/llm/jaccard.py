"""An exact Jaccard self-join of documents on their word shingles.

1. Documents with too many shingles that occur nowhere else cannot match and are pruned. The rest
   are deduplicated by shingle set, and each set is represented by its minimum ``doc_id``.
2. Each set is sorted by ascending shingle frequency for prefix filtering: similar sets must share
   a shingle in their prefixes.
3. Each prefix shingle maps to a *hub*, the most typical set with that shingle in its prefix, and
   each set is replicated once per hub. Skewed hubs are partitioned into tiles of bounded size.
4. Each tile runs the size-aware join of :mod:`isohyet.llm.overlap`, so candidate pairs are never
   materialized as rows.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.joins import lookup_join
from isohyet.llm.batches import (
    compute_batch_columns,
    mix,
    offsets,
    run_starts,
    to_utf8_bytes,
)
from isohyet.llm.components import find_connected_components
from isohyet.llm.overlap import find_similar_sets
from isohyet.llm.words import WHITE_SPACE, split_words
from isohyet.session import get_shuffle_partitions
from isohyet.workspace import ScratchSpace, materialize

BLOCK_SETS = 256
# Broadcast up to this many ids. Larger id lists require shuffling the texts.
MAX_BROADCAST_IDS = 4_000_000

# Larger sets occupy multiple slots in a block, which bounds memory use per tile.
_SHINGLES_PER_SLOT = 2048
_LINKS_SCHEMA = "left_id long, right_id long, similarity double"


def jaccard_components(
    documents_df: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Find connected components of documents linked by a similarity of at least ``percent``.

    A document's shingles are its distinct n-grams of ``width`` words, or one shingle of all its
    words if it has fewer. Words are split on ASCII whitespace, and only A to Z are lowercased.
    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in the component, for
    each input row.

    A null or blank text has an empty set and matches nothing. A row with a null id matches nothing
    and has no component. Duplicate rows produce duplicate results; rows with the same id but
    different texts are each compared by their own text. Texts are never truncated, other columns
    are ignored, and empty input produces empty output.
    """
    with ScratchSpace() as scratch:
        members_df, links_df = _similarity_join(
            scratch, documents_df, width, percent, block_sets, spanning=True
        )
        roots_df = find_connected_components(scratch, links_df).withColumnRenamed(
            "node", "set_id"
        )
        labelled_df = members_df.join(roots_df, "set_id", "left")
        component_id = F.coalesce("root", "set_id").alias("component_id")
        return materialize(labelled_df.select("doc_id", "n_shingles", component_id))


def jaccard_pairs(
    documents_df: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_sets: int = BLOCK_SETS,
) -> tuple[DataFrame, DataFrame]:
    """Return set membership and all similar pairs, using the rules of :func:`jaccard_components`.

    The first result has ``doc_id``, ``n_shingles`` and ``set_id``, the minimum id with the same
    set. The second has every similar pair of sets: ``left_id`` < ``right_id`` and ``similarity``.
    """
    with ScratchSpace() as scratch:
        members_df, links_df = _similarity_join(
            scratch, documents_df, width, percent, block_sets, spanning=False
        )
        return materialize(members_df), materialize(links_df.distinct())


def drop_near_duplicates(
    documents_df: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the first row of each component, ordered by id then text, with all its columns.

    Rows with a null id belong to no component and are always kept.
    """
    components_df = jaccard_components(documents_df, width, percent)
    is_canonical = F.bool_or(F.col("doc_id") == F.col("component_id"))
    id_stats_df = (
        components_df.dropna()
        .groupBy("doc_id")
        .agg(is_canonical.alias("leads"), F.count("*").alias("n"))
    )
    duplicate_ids_df = materialize(id_stats_df.filter("NOT leads OR n > 1"))
    row_number = F.expr(
        "row_number() OVER (PARTITION BY doc_id ORDER BY text NULLS LAST)"
    )
    canonical_duplicates_df = _filter_by_doc_ids(
        documents_df, duplicate_ids_df.filter("leads"), "semi"
    )
    deduped_df = canonical_duplicates_df.select(
        F.struct("*").alias("row"), row_number.alias("nth")
    ).filter("nth = 1")
    return _filter_by_doc_ids(documents_df, duplicate_ids_df, "anti").union(
        deduped_df.select("row.*")
    )


def _similarity_join(
    scratch: ScratchSpace,
    documents_df: DataFrame,
    width: int,
    percent: int,
    block_sets: int,
    spanning: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return set membership and links. ``spanning`` allows omitting transitively implied links."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent between 1 and 100")
    texts = documents_df.select(F.col("doc_id").cast("long"), "text")
    members_df = _build_set_membership(scratch, texts, width, percent)
    sets_df = _build_ordered_sets(scratch, texts, members_df, width, percent)
    assigned_df = scratch.hold(
        _assign_to_hubs(scratch, sets_df, percent, block_sets, spanning)
    )

    n_partitions = get_shuffle_partitions(documents_df.sparkSession)
    tile_keys = ("hub", "low", "high")
    tiles = (
        _assign_to_tiles(assigned_df)
        .repartition(n_partitions, *tile_keys)
        .groupBy(*tile_keys)
    )
    links_df = tiles.applyInArrow(
        lambda tile: _find_tile_links(tile, percent, spanning), _LINKS_SCHEMA
    )
    hub_links_df = assigned_df.filter("settled").select("hub", "set_id", F.lit(None))
    return members_df.select("doc_id", "n_shingles", "set_id"), links_df.union(
        hub_links_df
    )


def _build_set_membership(
    scratch: ScratchSpace, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return each row's set size, set id, and whether the set is a match candidate.

    Counting only the shingles in a sampled hash range is enough to prove, for most documents, that
    too many of their shingles occur nowhere else. The rest are compared on their full sets.
    """
    sample_fraction = min(1.0, (100 - percent) / 60)
    sampled_sets_df = scratch.hold(
        _shingle_texts(texts, width, sample_fraction).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    singleton_counts_df = (
        sampled_sets_df.select("row", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("n_sets"), F.min("row").alias("row"))
        .filter("n_sets = 1")
        .groupBy("row")
        .agg(F.count("*").alias("n_private"))
    )
    max_overlap = F.col("n_shingles") - F.coalesce("n_private", F.lit(0))
    is_candidate = (max_overlap >= _min_overlap(percent)) & (max_overlap > 0)
    flagged_df = sampled_sets_df.join(singleton_counts_df, "row", "left").select(
        "doc_id",
        "n_shingles",
        "digest",
        (is_candidate & F.col("doc_id").isNotNull()).alias("open"),
    )
    flagged_df = scratch.replace(sampled_sets_df, flagged_df)
    set_ids_df = (
        flagged_df.filter("open").groupBy("digest").agg(F.min("doc_id").alias("set_id"))
    )
    candidates_df = lookup_join(flagged_df.filter("open"), set_ids_df, "digest")
    pruned_df = flagged_df.filter("NOT open").withColumn("set_id", F.col("doc_id"))
    return scratch.replace(flagged_df, candidates_df.unionByName(pruned_df))


def _build_ordered_sets(
    scratch: ScratchSpace,
    texts: DataFrame,
    members_df: DataFrame,
    width: int,
    percent: int,
) -> DataFrame:
    """Return the distinct candidate sets with their shared shingles, by ascending frequency."""
    representatives_df = members_df.filter("open AND doc_id = set_id").select(
        "doc_id", "digest"
    )
    sets_df = scratch.hold(
        _shingle_texts(
            _filter_by_doc_ids(texts, representatives_df, "semi"), width, 1.0
        )
        .dropDuplicates(["doc_id", "digest"])
        .join(representatives_df, ["doc_id", "digest"], "semi")
        .withColumn("row", F.monotonically_increasing_id())
    )
    postings_df = sets_df.select("row", F.explode("shingles").alias("shingle"))
    frequencies_df = postings_df.groupBy("shingle").count().filter("count > 1")
    sorted_by_frequency = F.sort_array(F.collect_list(F.struct("count", "shingle")))
    ordered_df = (
        lookup_join(postings_df, frequencies_df, "shingle", "inner")
        .groupBy("row")
        .agg(
            sorted_by_frequency["shingle"].alias("shared"),
            F.sum("count").alias("support"),
        )
        .join(
            sets_df.select("row", F.col("doc_id").alias("set_id"), "n_shingles"), "row"
        )
        .filter(F.size("shared") >= _min_overlap(percent))
        .selectExpr(
            "row",
            "set_id",
            "n_shingles",
            "shared",
            "support / n_shingles AS typicality",
        )
    )
    return scratch.replace(sets_df, ordered_df)


def _assign_to_hubs(
    scratch: ScratchSpace,
    sets_df: DataFrame,
    percent: int,
    block_sets: int,
    spanning: bool,
) -> DataFrame:
    """Return one row per set and hub, with the fraction of a block that the set occupies.

    With ``spanning``, sets at a skewed hub that are similar to the hub itself are marked
    ``settled``. They are connected through the hub and need no pairwise comparison, so a large
    cluster of near-duplicates takes linear time.
    """
    prefix = F.slice(
        "shared", 1, (F.size("shared") - _min_overlap(percent) + 1).cast("int")
    )
    postings_df = sets_df.select(
        "row", "set_id", "typicality", F.explode(prefix).alias("shingle")
    )
    hubs_df = (
        postings_df.groupBy("shingle")
        .agg(
            F.max(F.struct("typicality", "set_id", "row")).alias("best"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
        .selectExpr("shingle", "best.set_id AS hub", "best.row AS hub_row")
    )
    assignments_df = scratch.hold(
        lookup_join(postings_df, hubs_df, "shingle", "inner")
        .select("hub", "hub_row", "row")
        .distinct()
    )
    skewed_hubs_df = (
        assignments_df.groupBy("hub_row").count().filter(F.col("count") > block_sets)
    )
    hub_sets_df = sets_df.selectExpr(
        "row AS hub_row", "n_shingles AS hub_size", "shared AS hub_shared"
    )
    hub_sets_df = hub_sets_df.join(
        skewed_hubs_df.filter(F.lit(spanning)), "hub_row", "semi"
    )

    overlap = F.array_size(F.array_intersect("shared", "hub_shared")).cast("long")
    is_similar = 100 * overlap >= percent * (
        F.col("n_shingles") + F.col("hub_size") - overlap
    )
    n_slots = F.least(F.ceil(F.size("shared") / _SHINGLES_PER_SLOT), F.lit(block_sets))
    return lookup_join(
        assignments_df.join(sets_df, "row"), hub_sets_df, "hub_row"
    ).select(
        "hub",
        "set_id",
        "n_shingles",
        "shared",
        F.coalesce(is_similar, F.lit(False)).alias("settled"),
        (n_slots / block_sets).cast("decimal(8, 6)").alias("fill"),
    )


def _assign_to_tiles(assigned_df: DataFrame) -> DataFrame:
    """Hash-partition each hub's sets into blocks and replicate each block to its tiles.

    A tile is a pair of blocks. Blocks of unsettled sets are numbered first.
    """

    def count_blocks(is_settled: bool) -> Column:
        return F.ceil(
            F.sum(F.when(F.col("settled") == is_settled, F.col("fill")).otherwise(0))
        )

    block_counts_df = assigned_df.groupBy("hub").agg(
        count_blocks(False).cast("int").alias("n_loose"),
        count_blocks(True).cast("int").alias("n_settled"),
    )
    id_hash = F.xxhash64("set_id")
    is_settled = F.col("settled")
    n_unsettled = F.col("n_loose")
    n_settled = F.col("n_settled")
    block = F.when(is_settled, n_unsettled + F.pmod(id_hash, n_settled)).otherwise(
        F.pmod(id_hash, n_unsettled)
    )
    n_partners = F.when(is_settled, n_unsettled).otherwise(n_unsettled + n_settled)
    return (
        lookup_join(
            assigned_df, block_counts_df.filter(n_unsettled > 0), "hub", "inner"
        )
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select(
            "hub", "low", "high", "block", "settled", "set_id", "n_shingles", "shared"
        )
    )


def _find_tile_links(tile: pa.Table, percent: int, spanning: bool) -> pa.Table:
    shingle_lists = tile["shared"].combine_chunks()
    items = (
        shingle_lists.flatten().dictionary_encode().indices.to_numpy().astype(np.intp)
    )
    shared_items = np.split(
        items, offsets(shingle_lists.value_lengths().to_numpy())[1:-1]
    )
    ids = tile["set_id"].to_pylist()
    row_indices = np.arange(tile.num_rows)
    join_sides = (
        row_indices if tile["low"][0] == tile["high"][0] else tile["block"].to_numpy()
    )
    components = (
        np.where(tile["settled"].to_numpy(), -1, row_indices) if spanning else None
    )
    pairs = list(
        find_similar_sets(
            shared_items, tile["n_shingles"].to_numpy(), percent, join_sides, components
        )
    )
    return pa.table(
        {
            "left_id": pa.array([min(ids[a], ids[b]) for a, b, _ in pairs], pa.int64()),
            "right_id": pa.array(
                [max(ids[a], ids[b]) for a, b, _ in pairs], pa.int64()
            ),
            "similarity": pa.array(
                [similarity for *_, similarity in pairs], pa.float64()
            ),
        }
    )


def _filter_by_doc_ids(
    documents_df: DataFrame, filter_df: DataFrame, how: str
) -> DataFrame:
    """Semi or anti join on ``doc_id``, broadcasting small id lists to avoid shuffling the texts."""
    ids_df = filter_df.select("doc_id")
    if ids_df.count() <= MAX_BROADCAST_IDS:
        ids_df = F.broadcast(ids_df)
    return documents_df.join(ids_df, "doc_id", how).select(*documents_df.columns)


def _min_overlap(percent: int) -> Column:
    return F.expr(f"(n_shingles * {percent} + 99) div 100")


def _shingle_texts(texts: DataFrame, width: int, fraction: float) -> DataFrame:
    """Return each text's set size, digest and shingles in the lowest ``fraction`` of hash space."""
    compute = partial(
        _compute_shingle_sets, width, np.uint64(min(int(fraction * 2**64), 2**64 - 1))
    )
    schema = "n_shingles long, digest binary, shingles array<long>"
    return compute_batch_columns(texts, ["doc_id"], [to_utf8_bytes()], compute, schema)


def _compute_shingle_sets(width: int, highest: np.uint64, texts: pa.Array) -> tuple:
    words = split_words(texts, WHITE_SPACE)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64
    )
    # Zero-pad each text so that one shorter than the shingle width still yields a single shingle.
    padded = np.insert(
        word_hashes[words.ids], np.repeat(words.bounds[1:], width - 1), 0
    )
    hashes = padded[: len(padded) - width + 1]
    for offset in range(1, width):
        hashes = mix(hashes, padded[offset : offset + len(hashes)])

    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    rows = []
    for start, count in zip(offsets(lengths + width - 1).tolist(), counts.tolist()):
        shingles = np.sort(hashes[start : start + count])
        shingles = shingles[run_starts(shingles)]
        sampled_shingles = shingles[: shingles.searchsorted(highest, "right")].view(
            np.int64
        )
        rows.append(
            (
                len(shingles),
                xxhash.xxh3_128_digest(shingles.tobytes()),
                sampled_shingles,
            )
        )
    return tuple(zip(*rows))
