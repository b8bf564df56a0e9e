"""Exact document frequencies of shingles, aggregated and joined back using shuffles.

Texts are hash-partitioned by ``slab``, and shingle hashes are range-partitioned into the same
number of shards. Each text partition sends each shard its distinct shingles in that range with
their partial counts, and receives the totals in the same order. A shingle is therefore shuffled
once per partition however common it is, and nothing is collected to the driver.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, pmod, xxhash64

from tallyworks.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    iter_key_runs,
    iter_slices,
)
from tallyworks.llm.shingles import Shingles


def with_shingle_frequencies(
    texts: DataFrame,
    width: int,
    num_partitions: int,
    text_filter: Callable[[Shingles, np.ndarray], np.ndarray],
) -> DataFrame:
    """Deduplicate on ``id`` and ``text``, adding the row count ``rows`` and ``frequencies``.

    ``frequencies`` holds the number of rows containing each of the text's ``Shingles``, in order.
    All rows are counted, but a text rejected by ``text_filter`` is returned as null with an empty
    ``frequencies`` array.
    """

    def shingle_batches(partition: pa.Table) -> list[tuple[pa.RecordBatch, Shingles]]:
        chunks = [
            batch[row_slice]
            for batch in partition.to_batches()
            for row_slice in iter_slices(batch["text"])
        ]
        return [(chunk, Shingles.of(chunk["text"], width)) for chunk in chunks]

    def compute_partial_counts(partition: pa.Table) -> pa.Table:
        batches = shingle_batches(partition)
        hashes, inverses = _unique_with_inverse(
            [shingles.hashes for _, shingles in batches]
        )
        row_counts = [
            batch["rows"].to_numpy()[offsets_to_parent_indices(shingles.offsets)]
            for batch, shingles in batches
        ]
        counts = _sum_counts_by_index(len(hashes), inverses, row_counts)
        shards = (hashes >> np.uint64(32)) * np.uint64(num_partitions) >> np.uint64(32)
        runs = [*iter_key_runs(shards)]
        deltas = (np.diff(hashes[run], prepend=np.uint64(0)) for run in runs)
        return pa.table(
            {
                "slab": pa.repeat(partition["slab"][0], len(runs)),
                "shard": pa.array([int(shards[run.start]) for run in runs], pa.int64()),
                "gaps": pa.array(map(_packed, deltas), pa.binary()),
                "counts": pa.array([_packed(counts[run]) for run in runs], pa.binary()),
            }
        )

    def merge_counts(shard: pa.Table) -> pa.Table:
        hashes, inverses = _unique_with_inverse(
            [_unpack_hashes(deltas).cumsum() for deltas in shard["gaps"]]
        )
        totals = _sum_counts_by_index(
            len(hashes), inverses, [*map(_unpack_hashes, shard["counts"])]
        )
        packed = pa.array(
            [_packed(totals[inverse]) for inverse in inverses], pa.binary()
        )
        return shard.select(["slab", "shard"]).append_column("totals", packed)

    def attach_frequencies(partition: pa.Table, shard_totals: pa.Table) -> pa.Table:
        batches = shingle_batches(partition)
        _, inverses = _unique_with_inverse([shingles.hashes for _, shingles in batches])
        ordered_totals = map(_unpack_hashes, shard_totals.sort_by("shard")["totals"])
        totals = np.concatenate([np.zeros(0, np.uint64), *ordered_totals]).view(
            np.int64
        )
        output_batches = []
        for (batch, shingles), inverse in zip(batches, inverses, strict=True):
            frequencies = totals[inverse]
            text_mask = text_filter(shingles, frequencies)
            shingle_mask = text_mask[offsets_to_parent_indices(shingles.offsets)]
            output_batches.append(
                pa.record_batch(
                    {
                        "id": batch["id"],
                        "text": batch["text"].take(
                            pa.array(np.arange(len(batch)), mask=~text_mask)
                        ),
                        "rows": batch["rows"],
                        "frequencies": to_list_array(
                            sizes_to_offsets(shingle_mask)[shingles.offsets],
                            frequencies[shingle_mask],
                        ),
                    }
                )
            )
        return pa.Table.from_batches(output_batches)

    keyed_df = texts.withColumn(
        "slab", pmod(xxhash64("id", "text"), lit(num_partitions))
    )
    distinct_df = (
        keyed_df.repartition("slab")
        .groupBy(keyed_df.columns)
        .agg(count("*").alias("rows"))
    )
    key_schema = "slab long, shard long"
    partial_counts_df = distinct_df.groupBy("slab").applyInArrow(
        compute_partial_counts, f"{key_schema}, gaps binary, counts binary"
    )
    totals_df = partial_counts_df.groupBy("shard").applyInArrow(
        merge_counts, f"{key_schema}, totals binary"
    )
    id_type = texts.schema["id"].dataType.simpleString()
    return (
        distinct_df.groupBy("slab")
        .cogroup(totals_df.groupBy("slab"))
        .applyInArrow(
            attach_frequencies,
            f"id {id_type}, text string, rows long, frequencies array<long>",
        )
    )


def _unique_with_inverse(
    arrays: list[np.ndarray],
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted unique values across all arrays, and each array's inverse indices."""
    values, inverse = np.unique(np.concatenate(arrays), return_inverse=True)
    return values, np.split(inverse, np.cumsum([len(array) for array in arrays])[:-1])


def _sum_counts_by_index(
    size: int, indices: list[np.ndarray], counts: list[np.ndarray]
) -> np.ndarray:
    totals = np.zeros(size, np.int64)
    for batch_indices, batch_counts in zip(indices, counts, strict=True):
        np.add.at(totals, batch_indices, batch_counts.view(np.int64))
    return totals


def _packed(values: np.ndarray) -> bytes:
    """Compress 64-bit values with zstd, byte-shuffling first so leading zeros compress well."""
    byte_planes = values.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(4) + pa.compress(byte_planes, "zstd", asbytes=True)


def _unpack_hashes(packed: pa.BinaryScalar) -> np.ndarray:
    data = packed.as_py()
    byte_planes = pa.decompress(
        data[4:], 8 * int.from_bytes(data[:4]), "zstd", asbytes=True
    )
    return np.frombuffer(byte_planes, np.uint8).reshape(8, -1).T.ravel().view(np.uint64)
