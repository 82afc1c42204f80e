"""Exact substring deduplication using matching statistics on one compressed FM-index per shard.

Querying every shard with every document would be quadratic in corpus size, so the corpus is sharded by content. A
window's *anchor* is its minimizer, the smallest of its word n-gram hashes. Consecutive windows with the same anchor
form a *passage*. Identical windows share an anchor, so a passage is indexed and searched only in its anchor's shard.

1. Split all texts into passages in a single scan, keeping only their positions and hashes.
2. Drop anchors that occur only once, since they cannot be in a repeat. Fetch one copy of each remaining passage.
3. Split the passages of hot anchors (too large for one shard) into individual windows, sharded by their own hashes.
4. Index each shard's words, query the index with its passages, and emit the matches that meet the minimum length.
5. Join the matches back to every occurrence of their passage.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.arrays import (
    split_batches_by_bytes,
    combine_hashes,
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from pricetide.llm.columns import (
    ROW_KEY,
    join_on_row_key,
    count_covered_words,
    let,
    merge_spans,
    spans_or_empty,
    index_sequence,
    columns_with_text,
    row_key,
    span,
    remove_spans,
)
from pricetide.llm.fm_index import FMIndex
from pricetide.llm.steps import (
    run_with_cleanup,
    salted_join,
    store,
    store_counts,
    store_with_metrics,
)
from pricetide.llm.words import Words, window_hashes
from pricetide.operators.skew import skew_aware_join, stage_for_join

MIN_WORDS = 50
SHARD_WORDS = 500_000

# A passage is identified by two independent 64-bit hashes.
_PASSAGE_KEY = ["anchor", "content"]
_OCCURRENCE_SCHEMA = "doc_key long, text_key int, first int, words int, anchor long, content long, anchors int"
_PASSAGE_SCHEMA = "anchor long, content long, count long, words int, text string"
_MATCH_SCHEMA = (
    "anchor long, content long, count long, is_window boolean, start long, stop long"
)


def _find_anchor_positions(
    ngram_hashes: np.ndarray, ngrams_per_window: int
) -> np.ndarray:
    """Return the position of the minimum in each sliding window of `ngrams_per_window` hashes, leftmost on ties."""
    minima = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    covered = 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)


def _find_occurrences(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each passage's position and hashes. `anchors` is 2 if it has its anchor at multiple positions, else 1."""
    ngram_size = ceil(window / 3)
    ngrams_per_window = window - ngram_size + 1
    for batch in split_batches_by_bytes(batches):
        words = Words.of(batch["text"])
        starts, windows_per_text = words.windows(window)
        if not len(starts):
            continue
        ngram_hashes = window_hashes(words.hashes(), ngram_size)
        anchor_pos = _find_anchor_positions(ngram_hashes, ngrams_per_window)[starts]
        anchors = ngram_hashes[anchor_pos]
        bounds = np.flatnonzero(
            np.r_[True, (anchors[1:] != anchors[:-1]) | (np.diff(starts) != 1)]
        )
        bounds = np.union1d(bounds, lengths_to_offsets(windows_per_text))
        # An anchor spans more than `ngrams_per_window` windows only in repetitive text; chunk such runs to that size.
        n_chunks = -(-np.diff(bounds) // ngrams_per_window)
        begin = np.repeat(bounds[:-1], n_chunks) + ngrams_per_window * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        end = np.r_[begin[1:], len(starts)] - 1

        first_word = starts[begin]
        sizes = end - begin + window
        hashes = sizes.astype(np.uint64)
        for offset in range(0, ngrams_per_window + window - 1, ngram_size):
            hashes = combine_hashes(
                hashes,
                ngram_hashes[first_word + np.minimum(offset, sizes - ngram_size)],
            )
        row_indices = np.searchsorted(words.offsets, first_word, side="right") - 1
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_indices) for name in ROW_KEY},
                "first": (first_word - words.offsets[row_indices]).astype(np.int32),
                "words": sizes.astype(np.int32),
                "anchor": anchors[begin].view(np.int64),
                "content": hashes.view(np.int64),
                "anchors": np.where(anchor_pos[begin] == anchor_pos[end], 1, 2).astype(
                    np.int32
                ),
            }
        )


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the text of the passages listed in each row's `wanted` column."""
    for batch in split_batches_by_bytes(batches):
        words, refs = Words.of(batch["text"]), batch["wanted"].flatten()
        text_starts = np.repeat(
            words.offsets[:-1], pc.list_value_length(batch["wanted"]).to_numpy()
        )
        sizes = refs.field("words").to_numpy()
        selected = words.vocabulary.take(
            words.codes[
                concat_ranges(text_starts + refs.field("first").to_numpy(), sizes)
            ]
        )
        texts = pc.binary_join(
            list_array(selected, lengths_to_offsets(sizes)),
            pa.scalar(" ", selected.type),
        )
        yield pa.record_batch(
            {
                **{
                    name: refs.field(name) for name in (*_PASSAGE_KEY, "count", "words")
                },
                "text": texts,
            }
        )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Find the maximal spans of at least `window` words in the shard's passages that are duplicated in the corpus."""
    words = Words.of(shard["text"].combine_chunks())
    index = FMIndex(words.codes, words.offsets, len(words.vocabulary))
    # A passage always matches itself. That counts as a duplicate only if its row represents multiple copies.
    min_occurrences = np.where(shard["count"].to_numpy() > 1, 1, 2)
    lengths = index.matching_statistics(words.codes, words.offsets, min_occurrences)
    match_positions = np.flatnonzero(
        (lengths >= window) & (lengths >= np.r_[0, lengths[:-1]])
    )
    row_indices = lengths_to_parent_indices(words.counts)[match_positions]
    starts = match_positions - words.offsets[row_indices]
    matches = shard.select([*_PASSAGE_KEY, "count", "is_window"]).take(row_indices)
    return matches.append_column("start", [starts]).append_column(
        "stop", [starts + lengths[match_positions]]
    )


def _find_candidate_occurrences(texts: DataFrame, window: int) -> DataFrame:
    """Return the occurrences of passages whose anchor appears more than once."""
    occurrences = store(
        texts.mapInArrow(partial(_find_occurrences, window=window), _OCCURRENCE_SCHEMA)
    )
    repeated = store_counts(
        occurrences.groupBy("anchor")
        .agg(F.sum("anchors").alias("count"))
        .filter(F.col("count") > 1)
    )
    return salted_join(
        occurrences.drop("anchors"),
        repeated.table,
        ["anchor"],
        "doc_key",
        repeated,
        "left_semi",
    )


def _get_distinct_passages(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    deduplicated = occurrences.groupBy(*_PASSAGE_KEY).agg(
        F.count("*").alias("count"),
        F.min(F.struct(*ROW_KEY, "first", "words")).alias("place"),
    )
    passage_refs = (
        deduplicated.select("*", "place.*")
        .groupBy(*ROW_KEY)
        .agg(
            F.collect_list(F.struct(*_PASSAGE_KEY, "count", "first", "words")).alias(
                "wanted"
            )
        )
    )
    return (
        texts.join(passage_refs, ROW_KEY)
        .dropDuplicates(ROW_KEY)
        .mapInArrow(_extract_passages, _PASSAGE_SCHEMA)
    )


def _explode_windows(passages: DataFrame, window: int) -> DataFrame:
    """Return one row per window, with its `start` in the `passage`, its `text` and its own `content` hash."""

    def build_windows(words: Column) -> Column:
        starts = index_sequence(F.size(words) - window + 1)
        return F.transform(
            starts, lambda start: F.concat_ws(" ", F.slice(words, start + 1, window))
        )

    exploded = F.posexplode_outer(let(F.split("text", " "), build_windows)).alias(
        "start", "text"
    )
    windows = passages.select(
        "anchor", F.col("content").alias("passage"), "count", exploded
    )
    return windows.withColumn("content", F.xxhash64("text"))


def _find_passage_matches(
    passages: DataFrame, total_words: int, window: int, shard_words: int
) -> DataFrame:
    """Return the repeated `spans` and occurrence `count` of each passage that contains repeats."""
    n_partitions = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(ceil(total_words / shard_words), n_partitions)
    anchor_sizes = passages.groupBy("anchor").agg(F.sum("words").alias("load"))
    hot_anchors = stage_for_join(
        anchor_sizes.filter(F.col("load") > total_words / n_shards / 2)
    )
    windows = _explode_windows(
        skew_aware_join(passages, hot_anchors, "anchor", "left_semi"), window
    )
    unsplit_passages = skew_aware_join(passages, hot_anchors, "anchor", "left").filter(
        F.col("load").isNull()
    )
    entries = unsplit_passages.select(
        *_PASSAGE_KEY, "text", "count", F.lit(False).alias("is_window")
    ).union(windows.groupBy(*_PASSAGE_KEY, "text").agg(F.sum("count"), F.lit(True)))
    shard_id = F.pmod(
        F.when(F.col("is_window"), F.col("content")).otherwise(F.col("anchor")),
        F.lit(n_shards),
    )
    matches = store_counts(
        entries.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(lambda table: _search_shard(table, window), _MATCH_SCHEMA)
    )

    window_hits = matches._replace(table=matches.table.filter("is_window"))
    repeated = salted_join(
        windows.drop("text"),
        window_hits.table,
        _PASSAGE_KEY,
        "passage",
        window_hits,
        "left_semi",
    )
    spans = (
        matches.table.filter(~F.col("is_window"))
        .select(*_PASSAGE_KEY, "count", "start", "stop")
        .union(
            repeated.select(
                "anchor", "passage", "count", "start", F.col("start") + window
            )
        )
    )
    collected_spans = F.collect_list(span(F.col("start"), F.col("stop")))
    return spans.groupBy(*_PASSAGE_KEY, "count").agg(
        merge_spans(collected_spans).alias("spans")
    )


def _find_repeated_spans(docs: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Return the merged `spans` for each `ROW_KEY` that has repeats."""
    spark = docs.sparkSession
    texts = docs.select(*row_key(docs), "text")

    def compute_spans() -> DataFrame:
        occurrences = run_with_cleanup(
            spark, lambda: _find_candidate_occurrences(texts, window)
        )
        passages, metrics = store_with_metrics(
            _get_distinct_passages(texts, occurrences), words=F.sum("words")
        )
        matches = store_counts(
            _find_passage_matches(passages, metrics["words"] or 0, window, shard_words)
        )
        joined = salted_join(
            occurrences.drop("words"),
            matches.table.drop("count"),
            _PASSAGE_KEY,
            "doc_key",
            matches,
        )
        doc_span = span(F.col("first") + F.col("start"), F.col("first") + F.col("stop"))
        exploded = joined.select(*ROW_KEY, "first", F.inline("spans"))
        return exploded.groupBy(*ROW_KEY).agg(
            merge_spans(F.collect_set(doc_span)).alias("spans")
        )

    return run_with_cleanup(spark, compute_spans)


def with_repeats_removed(
    docs: DataFrame, min_words: int = MIN_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove from `text` every sequence of at least `min_words` words that also starts elsewhere in the corpus.

    Words are compared exactly, ignoring the whitespace between them. All occurrences are removed, including repeats
    within one text. The result keeps all rows and columns, and adds `removed_spans` (word index ranges) and `n_removed`
    (the number of words removed). `shard_words` controls index size, and thus task memory, without changing the result.

    Texts without repeats, including null and empty ones, are unchanged. Duplicate rows count as repeats, and null or
    duplicate ids are allowed. Other columns pass through unless they share a name with an output column; `n_chars` is
    updated to match the new text.
    """
    repeats = _find_repeated_spans(docs, min_words, shard_words)
    docs = docs.drop("removed_spans", "n_removed")
    spans = spans_or_empty(repeats["spans"])
    return join_on_row_key(docs, repeats).select(
        *columns_with_text(docs, remove_spans(docs["text"], repeats["spans"])),
        spans.alias("removed_spans"),
        count_covered_words(spans).alias("n_removed"),
    )


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove repeats like `with_repeats_removed`, returning only the input columns."""
    repeats = _find_repeated_spans(docs, min_words, shard_words)
    return join_on_row_key(docs, repeats).select(
        columns_with_text(docs, remove_spans(docs["text"], repeats["spans"]))
    )
