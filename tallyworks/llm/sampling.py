"""Size-limited stratified sampling of labelled texts for classifier training."""

from collections.abc import Hashable, Mapping
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, when

from tallyworks.errors import InputError
from tallyworks.llm.expressions import deterministic_uniform
from tallyworks.storage import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on a sample's rows, text bytes and, optionally, distinct labels.

    The row and byte limits are split evenly across labels. Input DataFrames must have ``id`` and
    ``label`` columns. Rows are sampled by a hash of ``seed`` and ``id``.
    """

    rows: int
    text_bytes: int
    labels: int | None = None
    seed: int = 0

    def count_labels(self, labelled: DataFrame) -> dict[Hashable, int]:
        """Return the row count for each non-null label."""
        counts_df = labelled.where("label IS NOT NULL").groupBy("label").count()
        if self.labels is None:
            return dict(counts_df.collect())
        counts = dict(counts_df.limit(self.labels + 1).collect())
        if len(counts) > self.labels:
            raise InputError(f"There are more than {self.labels} distinct labels.")
        return counts

    def shortlist(
        self, labelled: DataFrame, counts: Mapping[Hashable, int]
    ) -> DataFrame:
        """Sample roughly each label's row quota, adding the sampling key ``ticket`` in [0, 1)."""
        inverse_rates = {
            label: count * len(counts) / self.rows for label, count in counts.items()
        }
        sampling_key = deterministic_uniform(self.seed, "id") * _lookup_by_label(
            inverse_rates
        )
        return labelled.withColumn("ticket", sampling_key).where("ticket < 1")

    def collect_texts(
        self, candidates: DataFrame, n_labels: int
    ) -> dict[Hashable, pa.Array]:
        """Collect distinct, untruncated texts up to each label's quota, lowest ``ticket`` first."""
        max_rows, max_bytes = (
            limit // max(n_labels, 1) for limit in (self.rows, self.text_bytes)
        )
        size = octet_length("text")
        eligible = candidates.where(size.between(1, max_bytes))
        deduped = materialize(
            eligible.groupBy("label", "text").agg(F.min("ticket").alias("ticket"))
        )
        sizes_df = deduped.select("label", "ticket", size.cast("long").alias("size"))
        sizes = sizes_df.orderBy("ticket").limit(2 * self.rows).toArrow().to_pandas()
        # This limit is only reached when a large number of texts share the same key.
        max_cutoff = sizes["ticket"].max() if len(sizes) == 2 * self.rows else 1
        cutoffs = {}
        for label, group in sizes.groupby("label"):
            n_rows = min(max_rows, int((group["size"].cumsum() <= max_bytes).sum()))
            cutoffs[label] = float(
                group["ticket"].iloc[n_rows] if n_rows < len(group) else max_cutoff
            )
        sample = deduped.where(col("ticket") < _lookup_by_label(cutoffs)).toArrow()
        order = pc.sort_indices(
            sample, [("ticket", "ascending"), ("text", "ascending")]
        )
        row_labels = sample["label"].take(order)
        return {
            label: sample["text"]
            .take(order.filter(pc.equal(row_labels, label)))
            .combine_chunks()
            for label in sorted(row_labels.unique().to_pylist())
        }


def _lookup_by_label(values: Mapping[Hashable, float]) -> Column:
    cases = [when(col("label") == label, value) for label, value in values.items()]
    return coalesce(*cases, lit(None).cast("double"))
