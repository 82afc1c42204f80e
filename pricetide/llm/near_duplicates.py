"""Group near-duplicate documents using bottom-k MinHash.

Texts with identical shingle sets are collapsed into one *node*. An inverted index on sketch values generates candidate
pairs, which are filtered by the union sketch estimate and verified by exact Jaccard similarity on full shingle sets.

Posting lists are never expanded into all pairs, and never truncated:

1. Prefix filtering indexes each node under only its rarest values, enough to guarantee that linked nodes share a list.
2. Each node is compared with the hub (the most typical node) of each of its lists. This connects most of a large group
   in linear time.
3. Lists that still span several groups are split further by the rarest shingles in their nodes' full sets. Unlike
   sketches, full sets distinguish an original from a copy edited outside the sketch. Each node is compared with the
   node that has the highest relative overlap bound in each list, and linked groups are merged, again in linear time.
4. A node that is still outside a list's largest group is paired only with members for which an exact upper bound on
   the overlap meets the similarity threshold.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.arrays import split_batches_by_bytes, list_array, lengths_to_offsets
from pricetide.llm.bottom_k import (
    SimilaritySettings,
    set_fingerprint,
    shingle_hashes,
    shingle_set,
)
from pricetide.llm.columns import ROW_KEY, row_key
from pricetide.llm.components import connected_components
from pricetide.llm.steps import (
    KeyCounts,
    run_with_cleanup,
    salted_join,
    store,
    store_counts,
    store_with_metrics,
)

_SKETCHES = "doc_id long, doc_key long, text_key int, n_shingles long, content binary, sketch array<long>"


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return list_array(
        np.concatenate(arrays),
        lengths_to_offsets(np.array([len(array) for array in arrays])),
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], rule: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        shingle_sets = list(shingle_hashes(batch["text"], rule.shingle_words))
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", *ROW_KEY)},
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "content": pa.array(map(set_fingerprint, shingle_sets), pa.binary()),
                "sketch": _to_list_array(
                    [hashes[: rule.sketch_size] for hashes in shingle_sets]
                ),
            }
        )


def _hash_shingles(
    batches: Iterator[pa.RecordBatch], rule: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        shingles = _to_list_array(
            list(shingle_hashes(batch["text"], rule.shingle_words))
        )
        yield batch.drop_columns("text").append_column("shingles", shingles)


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], rule: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    cached_text, other_shingles = None, set()
    for batch in batches:
        is_match = []
        texts = (batch[name].cast(pa.large_binary()) for name in ("text", "other_text"))
        for text, other_text in zip(*texts, strict=True):
            if other_text != cached_text:
                cached_text = other_text
                other_shingles = shingle_set(other_text.as_py(), rule.shingle_words)
            shingles = shingle_set(text.as_py(), rule.shingle_words)
            is_match.append(
                rule.is_enough(
                    len(shingles & other_shingles), len(shingles), len(other_shingles)
                )
            )
        yield batch.select(["doc_id", "other_doc_id"]).filter(
            pa.array(is_match, pa.bool_())
        )


def _add_other_prefix(df: DataFrame, *exclude_cols: str) -> DataFrame:
    return df.toDF(
        *(name if name in exclude_cols else f"other_{name}" for name in df.columns)
    )


def _collect_by_frequency() -> Column:
    return F.sort_array(F.collect_list(F.struct("count", "value")))["value"].alias(
        "rarest_first"
    )


def _find_candidates(
    nodes: DataFrame, texts: DataFrame, rule: SimilaritySettings
) -> DataFrame:
    """Return nodes that share enough sketch values for a match, with their `text` and posting list keys (`lists`)."""
    postings = nodes.select(
        "node", F.size("sketch").alias("size"), F.explode("sketch").alias("value")
    )
    shared_values = store_counts(
        postings.groupBy("value").count().filter(F.col("count") > 1)
    )
    overlaps = (
        salted_join(postings, shared_values.table, ["value"], "node", shared_values)
        .groupBy("node", "size")
        .agg(
            _collect_by_frequency(),
            F.sum(F.floor(16 * F.log2("count"))).alias("typicality"),
        )
    )
    # Prefix filter: if two sketches share t values, the rarest cannot be among the t - 1 most frequent of either.
    prefix_length = F.size("rarest_first") - rule.agreement_needed(F.col("size")) + 1
    prefix = F.slice("rarest_first", 1, prefix_length).alias("lists")
    indexed_nodes = overlaps.filter(prefix_length > 0).select(
        "node", "typicality", prefix
    )
    candidates = nodes.drop("content", "count").join(indexed_nodes, "node")
    return (
        candidates.join(texts.drop("doc_id"), ROW_KEY)
        .dropDuplicates(ROW_KEY)
        .drop(*ROW_KEY)
    )


def _links(
    pairs: DataFrame, candidates: DataFrame, rule: SimilaritySettings
) -> DataFrame:
    """Return `doc_id` and `other_doc_id` for pairs that pass both the sketch estimate and the exact Jaccard check."""
    nodes = candidates.select("node", "doc_id", "sketch", "text")
    pairs, stats = store_with_metrics(pairs, rows=F.count("*"))
    counts, other_counts = (
        KeyCounts(pairs.groupBy(key).count(), stats["rows"], stats["rows"])
        for key in ("node", "other_node")
    )
    joined = salted_join(pairs, nodes, ["node"], "other_node", counts)
    joined = salted_join(
        joined, _add_other_prefix(nodes), ["other_node"], "node", other_counts
    )
    likely_matches = joined.filter(
        rule.estimate_allows(F.col("sketch"), F.col("other_sketch"))
    )
    texts = likely_matches.select("doc_id", "other_doc_id", "text", "other_text")
    return texts.mapInArrow(
        partial(_verify_pairs, rule=rule), "doc_id long, other_doc_id long"
    )


def _pairs_with_hubs(candidates: DataFrame) -> DataFrame:
    postings = candidates.select(
        "node", "typicality", F.explode("lists").alias("value")
    )
    hub = F.max(F.struct("typicality", "node"))["node"].alias("other_node")
    hubs = store_counts(postings.groupBy("value").agg(hub, F.count("*").alias("count")))
    pairs = salted_join(
        postings.drop("typicality"), hubs.table.drop("count"), ["value"], "node", hubs
    )
    return (
        pairs.filter(F.col("node") != F.col("other_node"))
        .select("node", "other_node")
        .distinct()
    )


def _filter_cross_group_entries(postings: DataFrame) -> DataFrame:
    """Keep the postings (`node`, `group`, `value`) whose value spans several groups, adding the value's `count`."""
    stats = postings.groupBy("value").agg(
        F.count("*").alias("count"), (F.min("group") < F.max("group")).alias("mixed")
    )
    cross_group_values = store_counts(stats.filter("mixed").drop("mixed"))
    return salted_join(
        postings.drop("group"),
        cross_group_values.table,
        ["value"],
        "node",
        cross_group_values,
    )


def _get_cross_group_shingle_sets(
    candidates: DataFrame, groups: DataFrame, rule: SimilaritySettings
) -> DataFrame:
    """Return the `group` and all hashed `shingles` of nodes that share a posting list with another group."""
    grouped = candidates.join(groups.toDF("doc_id", "group"), "doc_id", "left")
    grouped = grouped.withColumn("group", F.coalesce("group", "doc_id")).select(
        "node", "group", "n_shingles", "lists"
    )
    postings = _filter_cross_group_entries(
        grouped.select("node", "group", F.explode("lists").alias("value"))
    )
    cross_group_nodes = grouped.drop("lists").join(
        postings.select("node").distinct(), "node"
    )
    schema = "node long, group long, n_shingles long, shingles array<long>"
    with_text = cross_group_nodes.join(candidates.select("node", "text"), "node")
    return with_text.mapInArrow(partial(_hash_shingles, rule=rule), schema)


def _build_prefix_index(shingle_sets: DataFrame, rule: SimilaritySettings) -> DataFrame:
    """Index nodes by each `value` that could be the rarest shared shingle of a cross-group match.

    `offer` is an upper bound on the pair's overlap, given that `value` is their rarest shared shingle.
    """
    shared = _filter_cross_group_entries(
        shingle_sets.select("node", "group", F.explode("shingles").alias("value"))
    )
    ranked = shingle_sets.drop("shingles").join(
        shared.groupBy("node").agg(_collect_by_frequency()), "node"
    )
    n_shared = F.size("rarest_first")
    prefix_length = (
        n_shared - F.ceil(F.col("n_shingles") * rule.percent / 100) + 1
    ).cast("int")
    postings = F.transform(
        F.slice("rarest_first", 1, F.greatest(prefix_length, F.lit(0))),
        lambda value, i: F.struct(value.alias("value"), (n_shared - i).alias("offer")),
    )
    return ranked.select("node", "group", "n_shingles", F.inline(postings))


def _pairs_by_max_overlap_bound(
    postings: DataFrame, rule: SimilaritySettings
) -> DataFrame:
    """Return at most one pair per posting, with the list's node whose overlap bound is highest relative to its size."""
    sort_key = F.struct(
        (F.col("offer") / F.col("n_shingles")).alias("part"),
        "node",
        "group",
        "n_shingles",
        "offer",
    )
    stats = store_counts(
        postings.groupBy("value").agg(
            F.max(sort_key).alias("best"), F.count("*").alias("count")
        )
    )
    return (
        salted_join(
            postings,
            _add_other_prefix(stats.table.select("value", "best.*"), "value"),
            ["value"],
            "node",
            stats,
        )
        .filter(F.col("group") != F.col("other_group"))
        .transform(_prune_pairs, rule)
    )


def _prune_pairs(meetings: DataFrame, rule: SimilaritySettings) -> DataFrame:
    can_match = rule.is_enough(
        F.least("offer", "other_offer"), F.col("n_shingles"), F.col("other_n_shingles")
    )
    ordered_pair = F.least("node", "other_node").alias("node"), F.greatest(
        "node", "other_node"
    ).alias("other_node")
    return meetings.filter(can_match).select(*ordered_pair).distinct()


def _pairs_across_groups(postings: DataFrame, rule: SimilaritySettings) -> DataFrame:
    groups = postings.groupBy("value", "group").agg(
        F.count("*").alias("count"), F.min("n_shingles").alias("smallest")
    )
    stats = store_counts(
        groups.groupBy("value").agg(
            F.max(F.struct("count", "group"))["group"].alias("largest_group"),
            F.min("smallest").alias("smallest"),
            F.sum("count").alias("count"),
        )
    )
    overlap_bound = F.col("offer")
    size = F.col("n_shingles")
    minority_postings = salted_join(
        postings, stats.table.drop("count"), ["value"], "node", stats
    ).filter(
        (F.col("group") != F.col("largest_group"))
        & rule.is_enough(overlap_bound, size, F.col("smallest"))
    )
    return (
        salted_join(
            _add_other_prefix(postings, "value"),
            minority_postings,
            ["value"],
            "other_node",
            stats,
        )
        .filter(
            (F.col("other_group") == F.col("largest_group"))
            | (F.col("other_group") < F.col("group"))
        )
        .transform(_prune_pairs, rule)
    )


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    new_links, stats = store_with_metrics(links, links=F.count("*"))
    return connected_components(groups.union(new_links)) if stats["links"] else groups


def _reassign_groups(
    postings: DataFrame, candidates: DataFrame, groups: DataFrame
) -> DataFrame:
    """Update each posting's group after a merge. Merging only removes cross-group pairs, so `offer` bounds hold."""
    node_groups = (
        candidates.select("node", "doc_id")
        .join(groups.toDF("doc_id", "merged"), "doc_id")
        .drop("doc_id")
    )
    joined = postings.join(node_groups, "node", "left")
    return joined.withColumn("group", F.coalesce("merged", "group")).drop("merged")


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, rule: SimilaritySettings
) -> DataFrame:
    candidates = store(_find_candidates(nodes, texts, rule))
    groups = connected_components(
        _links(_pairs_with_hubs(candidates), candidates, rule)
    )
    postings = store(
        _build_prefix_index(
            store(_get_cross_group_shingle_sets(candidates, groups, rule)), rule
        )
    )
    groups = _merged(
        groups, _links(_pairs_by_max_overlap_bound(postings, rule), candidates, rule)
    )
    postings = store(_reassign_groups(postings, candidates, groups))
    return _merged(
        groups, _links(_pairs_across_groups(postings, rule), candidates, rule)
    )


def _assign_components(docs: DataFrame, rule: SimilaritySettings) -> DataFrame:
    texts = docs.select(docs["doc_id"].cast("long"), *row_key(docs), "text")

    def label_documents() -> DataFrame:
        sketches = store(
            texts.mapInArrow(partial(_compute_sketches, rule=rule), _SKETCHES)
        )
        is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        representative = F.min(
            F.struct("doc_id", *ROW_KEY, "n_shingles", "sketch")
        ).alias("first")
        distinct_sets = (
            sketches.filter(is_eligible)
            .groupBy("content")
            .agg(representative, F.count("*").alias("count"))
        )
        node_id = F.monotonically_increasing_id().alias("node")
        nodes = store_counts(
            distinct_sets.select("content", "count", "first.*", node_id)
        )

        groups = _cluster_nodes(nodes.table, texts, rule).toDF("doc_id", "component")
        label = F.coalesce("component", "doc_id").alias("component_id")
        labels = nodes.table.join(groups, "doc_id", "left").select("content", label)
        rows = sketches.drop("sketch")
        labelled = salted_join(
            rows.filter(is_eligible), labels, ["content"], "doc_id", nodes
        )
        all_rows = labelled.unionByName(
            rows.filter(~is_eligible).withColumn("component_id", F.col("doc_id"))
        )
        is_representative = F.col("component_id").eqNullSafe(F.col("doc_id"))
        return all_rows.select(
            *ROW_KEY,
            "doc_id",
            "n_shingles",
            "component_id",
            is_representative.alias("kept"),
        )

    return run_with_cleanup(docs.sparkSession, label_documents)


def near_duplicate_groups(
    docs: DataFrame, rule: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest ID in the row's connected component, and `kept` is true if it equals `doc_id`.

    Rows with null or empty text never match. Rows with a null ID never match either, and are kept with a null
    component. Rows that share an ID are treated as one document with all their matches, and each gets a result. Texts
    are compared in full, without truncation. Other columns are ignored.
    """
    return _assign_components(docs, rule).drop(*ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame, rule: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows kept by `near_duplicate_groups` with all their columns, deduplicated by ID and text."""
    kept_keys = _assign_components(docs, rule).filter("kept").select(*ROW_KEY)
    keyed_docs = docs.select(*row_key(docs), F.struct("*").alias("own"))
    return (
        keyed_docs.join(kept_keys, ROW_KEY, "left_semi")
        .dropDuplicates(ROW_KEY)
        .select("own.*")
    )
