"""Group near-duplicate documents into classes using LSH over banded DartMinHash signatures.

Identical texts map to one node. Nodes that match on a band share a bucket. Buckets are never expanded
into all pairs or truncated:

1. Each member is compared with its bucket's hub, the member with the largest sum of bucket sizes over all
   its buckets. This resolves a near-duplicate group of any size with about one comparison per member.
2. A bucket whose members end up in different components may contain more edges. Its members go through an
   exact prefix-filter join (Xiao, Wang, Lin and Yu, 2008), which individually prunes documents that only
   share a passage and skips pairs that are already linked.

Every edge is verified against the full texts. Classes are the connected components of the resulting graph.
Aggregates are materialized before being joined back so that adaptive query execution can split every hot key.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.bloom import BloomFilter
from linetally.llm.corpus import with_matching_key, null_to_empty, read_table, row_key
from linetally.llm.darts import Shingler
from linetally.operators.components import connected_components, contract_edges, relabel
from linetally.sources.scratch import materialize, scratch_scope

# Prevents rounding error from filtering out a pair that is exactly at the threshold.
_FLOAT_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingles have a weighted Jaccard similarity of at least ``threshold``.

    A pair with similarity s shares no band with probability (1 - s ** band_rows) ** bands. By default,
    this false-negative rate is 6 in 100,000 at the threshold and 3 in 10 million at 0.85.
    """

    threshold: float = 0.8
    shingling: Shingler = Shingler(width=5)
    bands: int = 32
    band_rows: int = 6


def find_duplicate_classes(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, class_id, class_size`` for every row. ``class_id`` is the smallest ``doc_id`` in the class.

    Null, empty and blank texts form one class. Duplicate rows are counted individually. Ids do not affect
    grouping, so they may be null or duplicated. Other columns are ignored, and empty input produces an empty result.
    """
    return _assign_duplicate_classes(docs, likeness).select(
        "key.doc_id", F.col("first.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per class from :func:`find_duplicate_classes`, choosing the smallest ``doc_id``."""
    duplicates = _assign_duplicate_classes(docs, likeness).where(
        F.col("class_size") > 1
    )
    drop_flags = materialize(
        duplicates.select(
            "key", (F.col("key") != F.col("first")).alias("goes")
        ).distinct()
    )
    candidates, unique_docs = BloomFilter.of(drop_flags, "key").split(
        with_matching_key(docs, drop_flags)
    )
    deduplicated = candidates.dropDuplicates(["key"]).join(
        drop_flags.where("goes"), "key", "left_anti"
    )
    return unique_docs.unionByName(deduplicated).select("row.*")


def run_near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a class of exact and near duplicates."""
    return find_duplicate_classes(read_table(spark, data_dir, "documents"))


def _assign_duplicate_classes(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, the smallest key in its class (``first``) and the ``class_size``."""
    text = null_to_empty("text").alias("text")
    node = F.unhex(F.left(F.sha2(text, 256), F.lit(32))).alias("node")
    buckets = likeness.shingling.band_keys(
        text, likeness.bands, likeness.band_rows
    ).alias("buckets")
    with scratch_scope(docs.sparkSession) as materialize_result:
        signatures = materialize(docs.select(row_key().alias("key"), node, buckets))
        members = _find_shared_buckets(
            materialize(signatures.select("node", "buckets").distinct())
        )
        labels = _link_bucket_members(
            members,
            _with_texts(members.select("node"), docs.select(node, text)),
            likeness,
        )

        rows = materialize(
            relabel(
                signatures.select(
                    F.col("key").alias("node"), F.col("node").alias("component")
                ),
                labels,
            )
        )
        classes = rows.groupBy("component").agg(
            F.min("node").alias("first"), F.count("*").alias("class_size")
        )
        classified = rows.join(materialize(classes), "component")
        return materialize_result(
            classified.select(F.col("node").alias("key"), "first", "class_size")
        )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket, node, crowd, company`` for buckets with at least two members.

    ``crowd`` is the bucket size, and ``company`` is the total size of the node's shared buckets.
    """
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = materialize(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("crowd"))
        .where(F.col("crowd") > 1)
    )
    candidates, _ = BloomFilter.of(bucket_sizes, "bucket").split(entries)
    members = candidates.join(bucket_sizes, "bucket")
    return materialize(
        members.withColumn("company", F.sum("crowd").over(Window.partitionBy("node")))
    )


def _with_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Join the distinct rows of ``nodes`` to their texts, using a Bloom filter to avoid shuffling other texts."""
    distinct_nodes = materialize(nodes.distinct())
    candidates, _ = BloomFilter.of(distinct_nodes, "node").split(texts)
    return materialize(candidates.dropDuplicates(["node"]).join(distinct_nodes, "node"))


def _link_bucket_members(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``(node, component)`` labels for every member of a shared bucket."""
    hubs = materialize(
        members.groupBy("bucket").agg(F.max(F.struct("company", "node")).alias("hub"))
    )
    hub_pairs = (
        members.join(hubs, "bucket")
        .select("node", "hub.node", "hub.company")
        .toDF("a", "b", "company")
    )
    hub_edges = _confirmed(hub_pairs.where(F.col("a") != F.col("b")), texts, likeness)

    best_hubs = hub_edges.groupBy(F.col("a").alias("node")).agg(
        F.max(F.struct("company", "b"))["b"].alias("hub")
    )
    hub_assignments = texts.select("node").join(best_hubs, "node", "left")
    labels = materialize(
        hub_assignments.select("node", F.coalesce("hub", "node").alias("component"))
    )

    unresolved = _with_texts(_get_unresolved_labels(members, labels), texts)
    prefix_edges = _confirmed(
        _prefix_filter_candidates(unresolved, likeness),
        unresolved.select("node", "text"),
        likeness,
    )
    edges = hub_edges.select("a", "b").unionByName(prefix_edges)
    return materialize(
        relabel(labels, connected_components(contract_edges(edges, labels)))
    )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the distinct node pairs ``(a, b)`` whose texts meet the similarity threshold."""
    joined = pairs = materialize(pairs.distinct())
    for endpoint in ("b", "a"):
        joined = joined.join(texts.toDF(endpoint, f"text_{endpoint}"), endpoint)
    is_similar = likeness.shingling.similarity("text_a", "text_b") >= likeness.threshold
    return materialize(joined.where(is_similar).select(*pairs.columns))


def _get_unresolved_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return member labels for buckets spanning multiple components, skipping already compared two-member buckets."""
    labelled = materialize(
        members.where(F.col("crowd") > 2).select("bucket", "node").join(labels, "node")
    )
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .where("mixed")
    )
    return labelled.join(materialize(mixed_buckets), "bucket", "left_semi").select(
        "node", "component"
    )


def _prefix_filter_candidates(
    texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return all candidate pairs ``(a, b)`` from different components that could meet the threshold.

    Tokens (``strips``) are globally ordered by ascending frequency. The overlap of two texts is bounded by the
    shorter suffix (``rest``) from their first shared token, which must meet the minimum overlap for their sizes.
    """

    def meets_min_overlap(
        suffix_length: Column, size: Column, other_size: Column
    ) -> Column:
        return suffix_length + _FLOAT_TOLERANCE >= (size + other_size) * (
            likeness.threshold / (1 + likeness.threshold)
        )

    tokens = likeness.shingling.strips("text").alias("strips")
    surrogate_keys = [
        F.monotonically_increasing_id().alias("id"),
        F.xxhash64("component").alias("group"),
    ]
    token_sets = materialize(texts.select("node", *surrogate_keys, tokens))
    postings = token_sets.select(
        "id",
        "group",
        F.size("strips").alias("size"),
        F.explode("strips").alias("strip"),
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("count"), F.desc("strip"))
    )
    shared_postings = postings.join(
        materialize(postings.groupBy("strip").count().where(F.col("count") > 1)),
        "strip",
    )
    in_prefix = meets_min_overlap(F.col("rest"), F.col("size"), F.col("rest"))
    prefixes = materialize(
        shared_postings.withColumn("rest", suffix_length)
        .where(in_prefix)
        .join(token_sets.select("id", "node"), "id")
    )

    postings_with_stats = prefixes.join(
        materialize(_deduplicate_posting_lists(prefixes)), "strip"
    )
    minority_postings = postings_with_stats.where(F.col("group") != F.col("majority"))
    probes = minority_postings.where(
        meets_min_overlap(F.col("rest"), F.col("size"), F.col("min_size"))
    )
    probes = materialize(
        probes.select("strip", F.struct("node", "group", "size", "rest").alias("probe"))
    )
    matches = prefixes.join(probes, "strip").where(
        F.col("group") != F.col("probe.group")
    )
    candidates = matches.where(
        meets_min_overlap(
            F.least("rest", "probe.rest"), F.col("size"), F.col("probe.size")
        )
    )
    return candidates.select(
        F.least("node", "probe.node").alias("a"),
        F.greatest("node", "probe.node").alias("b"),
    )


def _deduplicate_posting_lists(prefixes: DataFrame) -> DataFrame:
    """Return the first token (``strip``), ``majority`` group and ``min_size`` of each distinct posting list."""
    group_stats = prefixes.groupBy("count", "strip", "group").agg(
        F.count("*").alias("n"),
        F.min("size").alias("min_size"),
        F.bit_xor(F.xxhash64("id")).alias("holders"),
    )
    posting_lists = group_stats.groupBy("count", "strip").agg(
        F.max(F.struct("n", "group"))["group"].alias("majority"),
        F.min("min_size").alias("min_size"),
        F.bit_xor("holders").alias("holders"),
    )
    first_token = F.min(F.struct("count", "strip", "majority", "min_size")).alias(
        "first"
    )
    return (
        posting_lists.groupBy("holders")
        .agg(first_token)
        .select("first.strip", "first.majority", "first.min_size")
    )
