"""Word shingles and their TF-IDF weights."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline_outer,
    least,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyworks.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    iter_key_runs,
    iter_slices,
    run_start_mask,
)
from tallyworks.llm.texts import Words
from tallyworks.operators.joins import join_lookup

# A shingle in at most this many documents is considered rare, regardless of corpus size.
MIN_RARE_DOCUMENTS = 10


@dataclass(frozen=True)
class Shingles:
    """Distinct shingle hashes and their counts per text; ``offsets`` mark the text boundaries."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Build lowercase shingles of ``width`` words. A shorter non-blank text is one shingle."""
        words = Words.of(pc.utf8_lower(texts))
        remaining = words.remaining()
        starts = np.flatnonzero((remaining >= width) | (words.positions() == 0))
        hashes = words.window_hashes(starts, np.minimum(remaining[starts], width))
        text_indices = offsets_to_parent_indices(words.offsets)[starts]
        for run in iter_key_runs(text_indices):
            hashes[run].sort()
        run_starts = np.flatnonzero(run_start_mask(text_indices, hashes))
        sizes = np.bincount(text_indices[run_starts], minlength=len(texts))
        return cls(
            hashes[run_starts],
            np.diff(run_starts, append=len(hashes)),
            sizes_to_offsets(sizes),
        )

    def weights(self, idf: np.ndarray) -> np.ndarray:
        """Return each shingle's sublinear TF-IDF weight, ``(1 + ln(count)) * idf``."""
        return (1 + np.log(self.counts)) * idf

    def shares(self, idf: np.ndarray) -> np.ndarray:
        """Return each shingle's weight as a fraction of its text's total weight."""
        weights = self.weights(idf)
        text_indices = offsets_to_parent_indices(self.offsets)
        return weights / np.bincount(text_indices, weights)[text_indices]


@dataclass(frozen=True)
class TfIdf:
    """Exact and floored variants of inverse document frequency, ``1 + ln(documents / frequency)``.

    Exact IDF downweights boilerplate, even if it appears in only a small fraction of documents.
    However, it lets the edits in a large near-duplicate cluster outweigh the shared text. Floored
    IDF avoids this by clamping the document frequency to at least ``floor``.
    """

    width: int
    documents: int
    floor: float

    @classmethod
    def of(cls, width: int, n_docs: int, rare_share: float) -> "TfIdf":
        return cls(width, n_docs, max(rare_share * n_docs, MIN_RARE_DOCUMENTS))

    def idfs(self, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact and floored IDF of each shingle.

        Similarity is scale-invariant and a weight of 1 is the cheapest to sample, so both are
        normalised to 1 for shingles with a document frequency of 2.
        """

        def idf(frequency: np.ndarray | float) -> np.ndarray:
            return 1 + np.log(self.documents / frequency)

        exact = idf(frequencies)
        return exact / idf(2), np.where(
            frequencies > self.floor, exact / idf(self.floor), 1.0
        )


def map_shingles(
    texts: DataFrame,
    width: int,
    schema: str,
    func: Callable[[Shingles, np.ndarray], list],
) -> DataFrame:
    """Replace ``text`` and ``frequencies`` with the ``schema`` columns computed by ``func``."""
    passthrough_schema = texts.drop("text", "frequencies").schema
    output_schema = StructType([*passthrough_schema, *StructType.fromDDL(schema)])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            frequencies = pc.list_flatten(chunk["frequencies"]).to_numpy()
            new_columns = func(Shingles.of(chunk["text"], width), frequencies)
            yield pa.record_batch(
                [*chunk.select(passthrough_schema.names).columns, *new_columns],
                names=output_schema.names,
            )

    return texts.mapInArrow(process_batches, output_schema)


def compute_private_shares(texts: DataFrame, tf_idf: TfIdf) -> DataFrame:
    """Compute ``private`` per ``id``: the fraction of its text's weight unique to its ``label``.

    Shingles with ``frequencies`` above the floor are assumed to be shared without a lookup, so
    only rare shingles are shuffled and the result is a lower bound. Each ID gets the minimum
    across all of its texts and both IDF variants.
    """

    def extract_rare_shingles(
        shingles: Shingles, frequencies: np.ndarray
    ) -> list[pa.Array]:
        is_rare = frequencies <= tf_idf.floor
        shares = [shingles.shares(idf)[is_rare] for idf in tf_idf.idfs(frequencies)]
        entries = pa.StructArray.from_arrays(
            [shingles.hashes[is_rare].view(np.int64), *shares],
            ["shingle", "exact", "floored"],
        )
        return [to_list_array(sizes_to_offsets(is_rare)[shingles.offsets], entries)]

    def sum_unshared_weight(share_col: str) -> Column:
        return F.sum(
            coalesce(when(col("is_shared").isNull(), col(share_col)), lit(0.0))
        )

    schema = "rare array<struct<shingle: long, exact: double, floored: double>>"
    versions = texts.withColumn("version", xxhash64("text"))
    entries = map_shingles(
        versions, tf_idf.width, schema, extract_rare_shingles
    ).select("id", "version", "label", inline_outer("rare"))
    shared = entries.groupBy("shingle").agg(
        (F.min("label") != F.max("label")).alias("is_shared")
    )
    return (
        join_lookup(entries, shared.filter("is_shared"), ["shingle"], "left")
        .groupBy("id", "version")
        .agg(
            least(sum_unshared_weight("exact"), sum_unshared_weight("floored")).alias(
                "private"
            )
        )
        .groupBy("id")
        .agg(F.min("private").alias("private"))
    )
