"""Allow and block rules for URLs, applied with a sort-merge range join.

When host labels are reversed, as in ``com.example.www.``, a domain and all its subdomains form one
contiguous interval in sort order, and any two such intervals are either nested or disjoint. URLs
and rules are sorted together, and a single sweep tracks the active intervals on a stack.
"""

import math
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    split,
    translate,
    xxhash64,
)

from tallyworks.functions.columns import build_struct
from tallyworks.llm.expressions import text_or_empty
from tallyworks.storage import measure

RULE_SCHEMA = "host string, path string, verdict string"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
SAMPLES_PER_RANGE = 50
RULES_PER_HOST = 200_000


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = "allow",
    key: str = "page_id",
    url_col: str = "url",
    rules_per_host: int = RULES_PER_HOST,
) -> DataFrame:
    """Return the ``key``, ``host``, ``path``, matched ``rule`` and ``verdict`` for each page row.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased; the path continues up to ``?`` or ``#``. ``rules`` follows ``RULE_SCHEMA``. A rule
    matches its host and all subdomains if its path is a prefix of the URL's path. The longest
    matching rule applies. Ties go to the longer host, then to ``block`` over ``allow``. If no rule
    matches, ``rule`` is null and the verdict is ``default_verdict``.

    A URL that is null or has no ``://`` gets an empty host and path. Long URLs are not truncated.
    Rules without a host or verdict are ignored, and a rule without a path matches every path.
    Duplicate rows and null keys are preserved, either input may be empty, and other columns are
    not read.

    Neither table is broadcast. Both are shuffled once, into salted range partitions that split hot
    hosts, and a task holds only the rules for the current URL's host and its parent domains. If a
    host has more than ``rules_per_host`` rules, the rules are split across several join passes,
    each of which refines the decisions of the previous one.
    """
    url = text_or_empty(url_col)
    urls = pages.select(
        col(key).alias("id"),
        _lowercase_host(regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
        xxhash64(key, url).alias("salt"),
    ).withColumn("domain", _reverse_host(col("host")))

    num_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioner = _build_range_partitioner(urls, num_partitions)
    result_df = urls.withColumn("range", partitioner("domain", "salt")).drop("salt")
    intervals = _build_rule_intervals(rules)
    max_rule_count = measure(intervals.groupBy("domain").count(), rules=F.max("count"))[
        "rules"
    ]
    num_passes = math.ceil((max_rule_count or 1) / rules_per_host)
    for pass_index in range(num_passes):
        pass_rules = _replicate_rules_per_range(
            intervals.filter(pmod(xxhash64("path"), num_passes) == pass_index),
            partitioner,
        )
        merged_df = (
            result_df.unionByName(pass_rules, allowMissingColumns=True)
            .repartitionById(num_partitions, "range")
            .sortWithinPartitions("domain", "host")
        )
        result_df = merged_df.mapInArrow(_sweep_sorted_urls, merged_df.schema)
    verdict = coalesce("decision.verdict", lit(default_verdict)).alias("verdict")
    return result_df.select(
        col("id").alias(key), "host", "path", "decision.rule", verdict
    )


def _lowercase_host(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _reverse_host(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _build_range_partitioner(
    urls: DataFrame, num_partitions: int
) -> Callable[..., Column]:
    """Build a UDF that assigns (domain, salt) keys to balanced range partitions.

    The sampled bounds affect only row placement, not results. They are fixed before the join
    starts, so a retried task sends its rows to the same partitions.
    """
    sample_size = num_partitions * SAMPLES_PER_RANGE
    fraction = min(1.0, sample_size / max(urls.count(), 1))
    sample_df = (
        urls.select("domain", "salt").sample(fraction, seed=0).limit(2 * sample_size)
    )
    sample = sorted(map(tuple, sample_df.collect()))
    bounds = [
        sample[len(sample) * i // num_partitions]
        for i in range(1, num_partitions)
        if sample
    ]

    @arrow_udf("int")
    def get_partition_id(domains: pa.Array, salts: pa.Array) -> pa.Array:
        keys = zip(domains.to_pylist(), salts.to_pylist())
        return pa.array([bisect_left(bounds, key) for key in keys], pa.int32())

    return get_partition_id


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return each valid rule's domain, path and ``decision``. Greater decisions take precedence."""
    host = _lowercase_host(col("host"))
    path = text_or_empty("path")
    rule = concat(host, path)
    decision = build_struct(
        length=F.length(rule),
        host_length=F.length(host),
        rule=rule,
        verdict=col("verdict"),
    )
    return rules.filter((host != "") & isnotnull("verdict")).select(
        _reverse_host(host).alias("domain"),
        path.alias("path"),
        decision.alias("decision"),
    )


def _replicate_rules_per_range(
    intervals: DataFrame, partitioner: Callable[..., Column]
) -> DataFrame:
    """Replicate each rule to every range partition that its interval overlaps."""
    # "/" sorts directly after ".", so replacing the trailing dot gives the interval's upper bound.
    bounds = col("domain"), regexp_replace("domain", r"\.\z", "/")
    first, last = (partitioner(bound, lit(-(2**63))) for bound in bounds)
    return intervals.withColumn("range", explode(sequence(first, last)))


@dataclass
class _ActiveDomain:
    """A domain interval that is active in the sweep, with its rule decisions indexed by path."""

    domain: str
    by_path: dict[str, tuple] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: str, decision: tuple) -> None:
        self.by_path[path] = max(decision, self.by_path.get(path, ()))
        self.path_lengths.add(len(path))

    def decide(self, path: str) -> tuple:
        return max(self.by_path.get(path[:length], ()) for length in self.path_lengths)


def _sweep_sorted_urls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match URLs to rules in a partition sorted by domain. Rules have a null host and sort first."""
    stack: list[_ActiveDomain] = []
    for batch in batches:
        decisions = []
        columns = (
            batch[name].to_pylist() for name in ("domain", "host", "path", "decision")
        )
        for domain, host, path, fields in zip(*columns):
            decision = tuple(fields.values()) if fields else ()
            while stack and not domain.startswith(stack[-1].domain):
                stack.pop()
            if host is not None:
                decisions.append(
                    max([decision, *(active.decide(path) for active in stack)]) or None
                )
                continue
            if not stack or stack[-1].domain != domain:
                stack.append(_ActiveDomain(domain))
            stack[-1].add(path, decision)
        field_index = batch.schema.get_field_index("decision")
        urls = batch.filter(batch["host"].is_valid())
        yield urls.set_column(
            field_index, "decision", pa.array(decisions, batch[field_index].type)
        )
