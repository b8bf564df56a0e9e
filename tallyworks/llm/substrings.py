"""Substring deduplication using fixed-block anchors.

Each text is split into non-overlapping blocks of half a window, so every window contains a full
block. The blocks are indexed, and every n-gram of the same length probes the index. Each hit is
then extended left and right to all windows that contain it. Extended windows that occur more than
once are merged into maximal repeats.

Texts are shuffled only once, into hash buckets ("slabs") of a few megabytes. Each slab then emits
only packed fingerprints, each at most twice, and receives the ones that are shared. Occurrences are
never compared pairwise, so a passage in a third of all documents costs no more than any other.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tallyworks.llm.batches import (
    to_list_array,
    find_indices,
    sizes_to_offsets,
    run_start_mask,
)
from tallyworks.llm.texts import MIX_MULTIPLIER_2, Words
from tallyworks.storage import measure

SLAB_BYTES = 2 << 20
# Per-row overhead in bytes (excluding text), and the ratio of slabs to fingerprint index shards.
ROW_BYTES = 64
SLABS_PER_SHARD = 4

_RESULT_SCHEMA = (
    "copies long, n_words long, n_removed long, "
    "repeats array<struct<start: long, end: long>>, kept_text string"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    key: str = "doc_id",
    text: str = "text",
    slab_bytes: int = SLAB_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including those within a single text, and matching uses the
    original input. Each output row has ``key``, ``n_words``, ``n_removed``, ``repeats`` (maximal
    removed spans as zero-based, end-exclusive word offsets) and ``kept_text`` (the remaining words
    joined by single spaces). Windows are compared by fingerprint, with a false positive rate of
    about one in ten trillion at any corpus size. ``slab_bytes`` trades task memory against the
    number of shuffled rows and does not affect the result.

    Null or empty text has no words, and a text shorter than a window keeps all of its words. Long
    texts are not truncated. Keys may be null or duplicated; duplicate rows count as repeats of each
    other and are all returned. Empty input yields empty output. Other columns are not read.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    texts = docs.select(col(key).alias("id"), col(text).alias("text"))
    stats = measure(texts, text=F.sum(octet_length("text")), rows=count("*"))
    n_slabs = max(
        1, math.ceil(((stats["text"] or 0) + ROW_BYTES * stats["rows"]) / slab_bytes)
    )
    search = _AnchorSearch(window, shards=math.ceil(n_slabs / SLABS_PER_SHARD))

    def group_by_slab():
        """Group deduplicated rows by slab. Spark reuses the same shuffle across calls."""
        bucketed = texts.withColumn("slab", pmod(xxhash64("id", "text"), lit(n_slabs)))
        grouped = bucketed.repartition("slab").groupBy("slab", "id", "text")
        return grouped.agg(count("*").alias("copies")).groupBy("slab")

    anchors = group_by_slab().applyInArrow(
        lambda slab: search.anchors(slab), _fingerprint_schema("int")
    )
    extensions = (
        group_by_slab()
        .cogroup(_find_shared_fingerprints(anchors, "int").groupBy("slab"))
        .applyInArrow(
            lambda slab, hits: search.extensions(slab, hits),
            _fingerprint_schema("long"),
        )
    )
    cleaned = (
        group_by_slab()
        .cogroup(_find_shared_fingerprints(extensions, "long").groupBy("slab"))
        .applyInArrow(
            lambda slab, confirmed: search.without_repeats(slab, confirmed),
            f"id {texts.schema['id'].dataType.simpleString()}, {_RESULT_SCHEMA}",
        )
    )
    exploded_copies = explode(array_repeat(lit(True), col("copies").cast("int")))
    return (
        cleaned.withColumn("copies", exploded_copies)
        .drop("copies")
        .withColumnRenamed("id", key)
    )


def _fingerprint_schema(key_type: str) -> str:
    return f"slab long, shard long, indexed array<{key_type}>, probes array<{key_type}>"


def _find_shared_fingerprints(fingerprints: DataFrame, key_type: str) -> DataFrame:
    """Return the fingerprints that are indexed and occur more than once, per slab and shard."""

    def probe_shard(shard: pa.Table) -> pa.Table:
        key_columns = [shard[name].combine_chunks() for name in ("indexed", "probes")]
        index = np.unique(key_columns[0].flatten().to_numpy())
        lookups = [
            find_indices(index, column.flatten().to_numpy()) for column in key_columns
        ]
        counts = sum(
            np.bincount(positions + 1, minlength=len(index) + 1)
            for positions in lookups
        )
        is_shared = np.append(counts[1:] > 1, False)
        results = []
        for column, positions in zip(key_columns, lookups):
            is_hit = is_shared[positions]
            offsets = sizes_to_offsets(is_hit)[
                sizes_to_offsets(column.value_lengths().to_numpy())
            ]
            matches = {
                "slab": shard["slab"],
                "shared": to_list_array(offsets, index[positions[is_hit]]),
            }
            results.append(pa.table(matches).filter(np.diff(offsets) > 0))
        return pa.concat_tables(results)

    schema = f"slab long, shared array<{key_type}>"
    return fingerprints.groupBy("shard").applyInArrow(probe_shard, schema)


@dataclass(frozen=True)
class _AnchorSearch:
    """The three per-slab stages: emit anchors, extend hits and remove repeats."""

    window: int
    shards: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def anchors(self, slab: pa.Table) -> pa.Table:
        """Emit fixed blocks as index entries and all other n-grams of that length as probes.

        A 32-bit hash is enough here because false positives are eliminated during extension.
        """
        words = Words.of(slab["text"].combine_chunks())
        starts = np.flatnonzero(words.remaining() >= self.block)
        hashes = words.window_hashes(starts, self.block)
        is_probe = words.positions()[starts] % self.block != 0
        shard_hashes = hashes >> np.uint64(32)
        return self._packed(
            slab, words, starts, hashes.astype(np.int32), shard_hashes, is_probe
        )

    def extensions(self, slab: pa.Table, hits: pa.Table) -> pa.Table:
        """Emit a fingerprint for every window that contains an anchor hit."""
        words = Words.of(slab["text"].combine_chunks())
        anchors = _find_shared_window_starts(words, self.block, hits, np.int32)
        min_starts = np.maximum(anchors - (self.window - self.block), 0)
        contains_hit = _interval_coverage_mask(
            min_starts, anchors + 1, len(words.codes)
        )
        starts = np.flatnonzero(contains_hit & (words.remaining() >= self.window))
        keys = words.window_hashes(starts, self.window).astype(np.int64)
        shard_hashes = words.window_hashes(starts, self.window, base=MIX_MULTIPLIER_2)
        return self._packed(
            slab, words, starts, keys, shard_hashes, np.zeros(len(starts), bool)
        )

    def without_repeats(self, slab: pa.Table, confirmed: pa.Table) -> pa.Table:
        """Merge the confirmed windows into maximal repeats and remove them from the texts."""
        words = Words.of(slab["text"].combine_chunks())
        starts = _find_shared_window_starts(words, self.window, confirmed, np.int64)
        is_removed = _interval_coverage_mask(
            starts, starts + self.window, len(words.codes)
        )
        positions = words.positions()
        is_run_start = run_start_mask(is_removed) | (positions == 0)
        is_first = is_removed & is_run_start
        is_last = is_removed & np.roll(is_run_start, -1)
        repeats = pa.StructArray.from_arrays(
            [positions[is_first], positions[is_last] + 1], ["start", "end"]
        )
        return pa.table(
            {
                "id": slab["id"],
                "copies": slab["copies"],
                "n_words": words.counts,
                "n_removed": np.diff(sizes_to_offsets(is_removed)[words.offsets]),
                "repeats": to_list_array(
                    sizes_to_offsets(is_first)[words.offsets], repeats
                ),
                "kept_text": words.joined(~is_removed).cast(slab["text"].type),
            }
        )

    def _packed(
        self,
        slab: pa.Table,
        words: Words,
        starts: np.ndarray,
        keys: np.ndarray,
        shard_hashes: np.ndarray,
        is_probe: np.ndarray,
    ) -> pa.Table:
        """Pack keys into one row per shard, emitting a key twice if it repeats within the slab."""
        in_duplicate_row = np.repeat(slab["copies"].to_numpy() > 1, words.counts)[
            starts
        ]
        list_ids = (shard_hashes % np.uint64(self.shards)).astype(
            np.int64
        ) * 2 + is_probe
        order = np.lexsort((keys, list_ids))
        run_starts = np.flatnonzero(run_start_mask(list_ids[order], keys[order]))
        is_repeated = (np.diff(run_starts, append=len(order)) > 1) | in_duplicate_row[
            order[run_starts]
        ]
        emit_indices = np.repeat(order[run_starts], 1 + is_repeated)
        keys = keys[emit_indices]
        is_probe = is_probe[emit_indices]
        shards = list_ids[emit_indices] // 2
        shard_starts = np.flatnonzero(run_start_mask(shards))
        offsets = np.append(shard_starts, len(emit_indices))
        return pa.table(
            {
                "slab": np.repeat(slab["slab"][:1].to_numpy(), len(shard_starts)),
                "shard": shards[shard_starts],
                "indexed": to_list_array(
                    sizes_to_offsets(~is_probe)[offsets], keys[~is_probe]
                ),
                "probes": to_list_array(
                    sizes_to_offsets(is_probe)[offsets], keys[is_probe]
                ),
            }
        )


def _find_shared_window_starts(
    words: Words, width: int, matches: pa.Table, key_type: type
) -> np.ndarray:
    """Return the start offsets of ``width``-word windows whose fingerprints are in ``matches``."""
    starts = np.flatnonzero(words.remaining() >= width)
    shared = matches["shared"].combine_chunks().flatten().to_numpy()
    return starts[
        find_indices(shared, words.window_hashes(starts, width).astype(key_type)) >= 0
    ]


def _interval_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any half-open interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas)[:size] > 0
