"""Near-duplicate document clustering with weighted MinHash LSH over TF-IDF shingles.

Two texts are linked if their similarity reaches the threshold under either ``TfIdf`` weighting.

1. Compute shingle document frequencies and prune texts with too much weight in unique shingles.
   The rest get one signature per weighting by consistent weighted sampling, split into bands. Texts
   that match on a band share an LSH bucket. Exact duplicates are collapsed to one representative.
2. Partition the texts in shared buckets into tiles of bounded size, co-locating bucket members
   where they fit. A task verifies a tile by exact weighted Jaccard similarity and returns one edge
   per text. This resolves small buckets and connects very large duplicate groups in linear time.
3. In buckets that still span several clusters, compare the texts outside the main cluster with all
   other members. No link within a bucket is missed, however large the bucket.
4. Before doing so for an oversized bucket, bound each text's similarity to the other clusters by
   the weight it shares with none of them. This prunes pages built from the same template, which are
   similar but below the threshold, in linear time.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    make_valid_utf8,
    max_by,
    min_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallyworks.llm.batches import to_list_array, offsets_to_parent_indices
from tallyworks.llm.components import connected_components, label_components
from tallyworks.llm.frequencies import with_shingle_frequencies
from tallyworks.llm.shingles import (
    Shingles,
    TfIdf,
    map_shingles,
    compute_private_shares,
)
from tallyworks.llm.weighted_minhash import (
    band_keys,
    weighted_jaccard,
    weighted_minhashes,
)
from tallyworks.operators.joins import join_lookup, broadcast_if_small
from tallyworks.storage import materialize, materialize_and_measure, measure

# Prevents floating-point error from dropping a pair that lies exactly on the threshold.
TOLERANCE = 1e-9
# Duplicate rows are re-expanded in chunks of this size to avoid building very large arrays.
REPEAT_RUN = 1 << 16


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity and LSH settings for near-duplicate detection.

    With the default bands, the false negative rate is 1 in 2,800 for a pair exactly on the default
    threshold and 1 in 57 million at 0.9. ``rare_share`` sets the floor of ``TfIdf``. A block is
    limited to about ``block_bytes`` of text and ``block_rows`` texts; a tile is two blocks.
    Shingles are counted in chunks of about ``slab_bytes`` of text.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    rare_share: float = 0.01
    bands: int = 20
    band_samples: int = 5
    block_bytes: int = 2 << 20
    block_rows: int = 512
    slab_bytes: int = 8 << 20


def cluster_near_duplicates(
    docs: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key`` and ``class_id``, the smallest key in its near-duplicate cluster.

    Texts are compared in full and case-insensitively. A text that is null or has no words forms a
    singleton cluster. Rows that share a key count as one document, linked through any of its texts,
    and are all returned. Rows with a null key are not compared and get a null ``class_id``. Empty
    input produces empty output, and other columns are not read.
    """
    texts = docs.select(col(key).alias("id"), make_valid_utf8(text).alias("text"))
    texts, tf_idf = _compute_tf_idf(texts, settings)
    signatures = materialize(_compute_signatures(texts, tf_idf, settings))
    distinct_signatures = materialize(
        signatures.filter("digest IS NOT NULL")
        .groupBy("digest", "cost", "buckets")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    members = materialize(_get_bucket_members(distinct_signatures))
    candidates = join_lookup(
        texts.drop("rows"), members.select("id").distinct(), ["id"], "semi"
    )
    candidates = candidates.filter("text IS NOT NULL")

    def verify_tiles(seats: DataFrame) -> DataFrame:
        return _verified_links(candidates, seats, tf_idf, settings.threshold)

    initial_tiles = materialize(_assign_initial_tiles(members, settings.block_bytes))
    clusters = connected_components(verify_tiles(initial_tiles))
    labelled_members = _label_bucket_members(members, initial_tiles, clusters)
    new_edges = verify_tiles(
        _assign_remaining_tiles(labelled_members, candidates, tf_idf, settings)
    )
    if not new_edges.isEmpty():
        clusters = connected_components(clusters.unionByName(new_edges))

    exact_duplicates = distinct_signatures.filter("copies > 1").select(
        "digest", col("id").alias("first_copy")
    )
    rows = join_lookup(
        signatures.select("id", "rows", "digest"), exact_duplicates, ["digest"], "left"
    )
    rows = rows.select("id", "rows", coalesce("first_copy", "id").alias("child"))
    return _expand_by_row_count(join_lookup(rows, clusters, ["child"], "left")).select(
        col("id").alias(key), coalesce("parent", "child").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest key in each cluster, with all its columns unchanged.

    Rows with a null key are kept. Other rows are also deduplicated on key and text.
    """
    clusters = cluster_near_duplicates(docs, settings, key, text).toDF("id", "class_id")
    key_stats = (
        clusters.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            bool_and(col("id") == col("class_id")).alias("stays"),
            count("*").alias("rows"),
        )
    )
    flagged_keys, metrics = materialize_and_measure(
        key_stats.filter("NOT stays OR rows > 1"), repeated=count_if("stays")
    )
    unique_docs = join_lookup(
        docs, flagged_keys.select(col("id").alias(key)), [key], "anti"
    )
    if not metrics["repeated"]:
        return unique_docs
    duplicate_key_docs = join_lookup(
        docs, flagged_keys.filter("stays").select(col("id").alias(key)), [key], "semi"
    )
    return unique_docs.unionByName(duplicate_key_docs.dropDuplicates([key, text]))


def _compute_tf_idf(
    texts: DataFrame, settings: SimilaritySettings
) -> tuple[DataFrame, TfIdf]:
    """Return the distinct rows with their shingle frequencies, and the TF-IDF weighting.

    A text's similarity is bounded by the fraction of its weight shared with other rows. If that is
    below the threshold under both weightings, the text cannot match and is set to null.
    """
    corpus_stats = measure(texts, rows=count("*"), text=F.sum(octet_length("text") + 1))
    tf_idf = TfIdf.of(settings.shingle_words, corpus_stats["rows"], settings.rare_share)

    def can_reach_threshold(shingles: Shingles, frequencies: np.ndarray) -> np.ndarray:
        text_indices = offsets_to_parent_indices(shingles.offsets)
        num_texts = len(shingles.offsets) - 1
        shared_fractions = [
            np.bincount(
                text_indices, shingles.shares(idf) * (frequencies > 1), num_texts
            )
            for idf in tf_idf.idfs(frequencies)
        ]
        return np.maximum(*shared_fractions) >= settings.threshold - 2 * TOLERANCE

    num_chunks = (corpus_stats["text"] or 0) // settings.slab_bytes + 1
    return (
        materialize(
            with_shingle_frequencies(
                texts, tf_idf.width, num_chunks, can_reach_threshold
            )
        ),
        tf_idf,
    )


def _expand_by_row_count(df: DataFrame) -> DataFrame:
    """Repeat each row the number of times given by its ``rows`` column."""
    chunks = df.withColumn("rows", explode(sequence("rows", lit(1), lit(-REPEAT_RUN))))
    chunk_size = least("rows", lit(REPEAT_RUN))
    return chunks.withColumn("rows", explode(sequence(lit(1), chunk_size))).drop("rows")


def _compute_signatures(
    texts: DataFrame, tf_idf: TfIdf, settings: SimilaritySettings
) -> DataFrame:
    """Compute each row's LSH buckets, block cost and digest (null if excluded from comparison)."""

    def compute_buckets(shingles: Shingles, frequencies: np.ndarray) -> list:
        num_bands = settings.bands
        num_samples = settings.bands * settings.band_samples
        keys = np.hstack(
            [
                band_keys(
                    weighted_minhashes(shingles, shingles.weights(idf), num_samples),
                    num_bands,
                )
                for idf in tf_idf.idfs(frequencies)
            ]
        )
        keys_per_text = to_list_array(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )
        return [keys_per_text, np.diff(shingles.offsets) > 0]

    min_cost = lit(settings.block_bytes // settings.block_rows)
    hashed_texts = texts.withColumns(
        {
            "cost": greatest(octet_length("text"), min_cost),
            "digest": unhex(sha2("text", 256)),
        }
    )
    schema = "buckets array<long>, has_words boolean"
    is_comparable = col("has_words") & isnotnull("id")
    return map_shingles(hashed_texts, tf_idf.width, schema, compute_buckets).select(
        "id",
        "rows",
        array_distinct("buckets").alias("buckets"),
        "cost",
        when(is_comparable, col("digest")).alias("digest"),
    )


def _get_bucket_members(distinct_signatures: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, with each bucket's smallest id as ``pivot``."""
    members = distinct_signatures.select(
        "id", "cost", explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("id").alias("pivot"), F.max("id").alias("last")
    )
    return join_lookup(
        members, buckets.filter(col("pivot") != col("last")).drop("last"), ["bucket"]
    )


def _block(num_blocks: Column, *salt: str) -> Column:
    return pmod(xxhash64("id", *salt), num_blocks)


def _assign_initial_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each text to a tile of its smallest pivot (``is_home``) and one of a random pivot.

    A pivot's texts are hash-partitioned into blocks, with a different salt for each of the two
    assignments. The blocks of a large group therefore overlap at random, which connects them.
    """
    selected_pivots = members.groupBy("id").agg(
        F.max("cost").alias("cost"),
        array(F.min("pivot"), min_by("pivot", xxhash64("id", "bucket"))).alias(
            "pivots"
        ),
    )
    assignments = selected_pivots.select(
        "id", "cost", posexplode("pivots").alias("seat", "pivot")
    )
    block_counts = assignments.groupBy("pivot").agg(
        ceil(F.sum("cost") / (2 * block_bytes)).alias("blocks")
    )
    tile = xxhash64("pivot", _block(col("blocks"), "seat")).alias("tile")
    grouped_assignments = join_lookup(assignments, block_counts, ["pivot"]).groupBy(
        "id", tile
    )
    return grouped_assignments.agg(bool_or(col("seat") == 0).alias("is_home"))


def _label_bucket_members(
    members: DataFrame, seats: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Add each bucket member's primary tile as ``home`` and its current cluster as ``label``."""
    primary_tiles = seats.filter("is_home").select("id", col("tile").alias("home"))
    with_parents = join_lookup(
        primary_tiles, clusters.toDF("id", "parent"), ["id"], "left"
    )
    labels = with_parents.select("id", "home", coalesce("parent", "id").alias("label"))
    return join_lookup(members, labels, ["id"])


def _assign_remaining_tiles(
    labelled_members: DataFrame,
    candidates: DataFrame,
    tf_idf: TfIdf,
    settings: SimilaritySettings,
) -> DataFrame:
    """Assign tiles that cover every pair within a bucket that could still link two clusters.

    If the fractions p and q of two texts' weights are private (not shared with other clusters),
    their similarity is at most 1 / (1/(1-p) + 1/(1-q) - 1). At threshold t, a text with p > 1 - t
    cannot match, and texts with p > (1 - t) / (1 + t) (``is_aloof``) cannot match each other.
    """
    labelled_members = labelled_members.withColumn("is_aloof", lit(False))
    is_oversized = col("other_blocks") > 1
    plans, metrics = materialize_and_measure(
        _plan_bucket_blocks(labelled_members, settings.block_bytes),
        crowded=count_if(is_oversized),
    )
    assignments = _build_block_pairs(labelled_members, plans.filter(~is_oversized))
    if not metrics["crowded"]:
        return assignments

    oversized_buckets = plans.filter(is_oversized).select("bucket")
    oversized_members = materialize(
        join_lookup(labelled_members, oversized_buckets, ["bucket"], "semi")
    )
    texts = join_lookup(
        candidates, oversized_members.select("id", "label").distinct(), ["id"]
    )
    cutoff = settings.threshold - 2 * TOLERANCE
    private = col("private")
    shares = compute_private_shares(texts, tf_idf).filter(private <= 1 - cutoff)
    eligible = join_lookup(oversized_members, shares, ["id"]).withColumn(
        "is_aloof", private > (1 - cutoff) / (1 + cutoff)
    )
    return assignments.unionByName(
        _build_block_pairs(
            eligible, _plan_bucket_blocks(eligible, settings.block_bytes)
        )
    )


def _plan_bucket_blocks(labelled_members: DataFrame, block_bytes: int) -> DataFrame:
    """Choose each unresolved bucket's main group and count the blocks inside and outside it.

    The main group is the largest one that needs no internal comparisons. It is the cluster
    ``main`` or, if that is null, all texts flagged ``is_aloof``.
    """
    cluster_stats = labelled_members.groupBy("bucket", "label").agg(
        F.sum("cost").alias("cost"),
        F.sum(col("cost") * col("is_aloof").cast("int")).alias("aloof_cost"),
        F.min("home").alias("first_home"),
        F.max("home").alias("last_home"),
        bit_xor(xxhash64("id")).alias("roster"),
    )
    main_cost = greatest(F.max("cost"), F.sum("aloof_cost"))
    largest_cluster = max_by("label", struct("cost", "label"))
    unresolved_buckets = (
        cluster_stats.groupBy("bucket")
        .agg(
            when(F.max("cost") == main_cost, largest_cluster).alias("main"),
            ceil(main_cost / block_bytes).alias("main_blocks"),
            ceil((F.sum("cost") - main_cost) / block_bytes).alias("other_blocks"),
            (F.min("first_home") == F.max("last_home")).alias("have_met"),
            bit_xor("roster").alias("roster"),
        )
        .filter("other_blocks > 0 AND NOT have_met")
    )
    # Different bands often produce buckets with the same members, so deduplicate them.
    return unresolved_buckets.groupBy(
        "roster", "main", "main_blocks", "other_blocks"
    ).agg(F.min("bucket").alias("bucket"))


def _build_block_pairs(labelled_members: DataFrame, plans: DataFrame) -> DataFrame:
    """Pair each block outside a bucket's main group (numbered first) with every other block."""
    main_blocks = col("main_blocks")
    other_blocks = col("other_blocks")
    in_main = coalesce(col("label") == col("main"), "is_aloof")
    block_id = when(in_main, other_blocks + _block(main_blocks)).otherwise(
        _block(other_blocks)
    )
    paired_block_ids = sequence(
        lit(0), when(in_main, other_blocks).otherwise(other_blocks + main_blocks) - 1
    )
    block_pairs = join_lookup(labelled_members, plans, ["bucket"]).select(
        "id",
        "bucket",
        block_id.alias("own"),
        explode(paired_block_ids).alias("partner"),
    )
    tile = xxhash64("bucket", least("own", "partner"), greatest("own", "partner"))
    return block_pairs.filter("own != partner").select("id", tile.alias("tile"))


def _verified_links(
    candidates: DataFrame, seats: DataFrame, tf_idf: TfIdf, threshold: float
) -> DataFrame:
    """For each tile in ``seats``, link every text to the smallest id in its connected component."""

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        shingles = Shingles.of(tile["text"].combine_chunks(), tf_idf.width)
        idfs = tf_idf.idfs(pc.list_flatten(tile["frequencies"]).to_numpy())
        max_similarity = np.maximum(*(weighted_jaccard(shingles, idf) for idf in idfs))
        root_indices = label_components(max_similarity >= threshold - TOLERANCE)
        return pa.table({"child": tile["id"], "parent": tile["id"].take(root_indices)})

    id_type = candidates.schema["id"].dataType.simpleString()
    tiles = candidates.join(
        broadcast_if_small(seats.select("id", "tile")), "id"
    ).groupBy("tile")
    edges = tiles.applyInArrow(link_tile, f"child {id_type}, parent {id_type}")
    return materialize(edges.filter("child != parent"))
