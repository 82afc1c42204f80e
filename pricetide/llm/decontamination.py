"""Detect and remove benchmark text in training documents, using only built-in Spark functions.

Texts are normalised to words made of lower-case ASCII letters, digits and any non-ASCII characters. The hashes of the
benchmark's word windows (n-grams) are broadcast and joined map-side against every document window. Matches are then
compared word for word to rule out hash collisions. Only matches are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.columns import (
    ROW_KEY,
    ascii_lower,
    join_on_row_key,
    count_covered_words,
    let,
    to_char_class,
    merge_spans,
    spans_or_empty,
    index_sequence,
    columns_with_text,
    row_key,
    span,
    remove_spans,
    split_words,
)
from pricetide.operators.skew import JoinSide, stage_for_join

SEPARATORS = to_char_class(
    character for character in map(chr, range(128)) if not character.isalnum()
)
WINDOW_WORDS = 10


def _normalised_words(text: Column) -> Column:
    return split_words(ascii_lower(text), SEPARATORS)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> JoinSide:
    """Materialise each distinct word `window` with its `hash` and `items`, and collect size metrics for the join."""

    def build_windows(words: Column) -> Column:
        n_windows = F.least(
            F.size(words), F.greatest(F.size(words) - window_words + 1, F.lit(1))
        )
        return F.transform(
            index_sequence(n_windows), lambda i: F.slice(words, i + 1, window_words)
        )

    item_windows = benchmark.select(
        "item_id",
        F.explode_outer(let(_normalised_words(F.col("text")), build_windows)).alias(
            "window"
        ),
    )
    windows = (
        item_windows.filter(F.col("window").isNotNull())
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("items"))
    )
    return stage_for_join(
        windows.withColumn("hash", F.xxhash64("window")),
        sizes=F.collect_set(F.size("window")),
    )


def _match_windows(docs: DataFrame, windows: JoinSide) -> DataFrame:
    """Return one row per occurrence of a benchmark window, with its `span` and `items`."""
    sizes = sorted(windows.measured["sizes"]) or [1]
    word_columns = [f"word_{i}" for i in range(sizes[-1])]
    tokenised = docs.select(
        *row_key(docs), _normalised_words(F.col("text")).alias("words")
    )
    sliding_windows = F.arrays_zip(
        *(F.slice("words", i + 1, F.size("words")) for i in range(len(word_columns)))
    )
    # Use an outer explode: for an inner one, Spark adds a filter that tokenises the text a second time.
    exploded = tokenised.select(
        *ROW_KEY, F.posexplode_outer(sliding_windows).alias("start", "next")
    )
    doc_windows = exploded.select(*ROW_KEY, "start", "next.*")
    hashes = F.array(
        *(
            F.struct(
                F.lit(n).alias("size"), F.xxhash64(*word_columns[:n]).alias("hash")
            )
            for n in sizes
        )
    )
    candidates = (
        doc_windows.toDF(*ROW_KEY, "start", *word_columns)
        .select("*", F.inline(hashes))
        .join(windows.rows, "hash")
    )
    matches = candidates.filter(
        F.slice(F.array(*word_columns), 1, F.col("size")) == F.col("window")
    )
    return matches.select(
        *ROW_KEY,
        span(F.col("start"), F.col("start") + F.col("size")).alias("span"),
        "items",
    )


def _find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return `spans` and `item_ids` for each contaminated row, with a broadcast hint if the result is small enough."""
    matches = _match_windows(
        docs, _build_benchmark_windows(benchmark, window_words)
    ).withColumn("item", F.explode_outer("items"))
    grouped = matches.groupBy(*ROW_KEY).agg(
        F.collect_set("span").alias("spans"), F.collect_set("item").alias("item_ids")
    )
    merged = grouped.withColumns(
        {"spans": merge_spans(F.col("spans")), "item_ids": F.sort_array("item_ids")}
    )
    return stage_for_join(merged).rows


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, the matched word `spans` and sorted matching `item_ids` per row of `docs`.

    A window is `window_words` consecutive words of a benchmark item (`item_id`, `text`), or the whole item if it is
    shorter. The windows are broadcast if they are small enough, and shuffle-joined on their hash otherwise.

    Null and empty texts have no words in either input. Items with a null id can match but are not listed, and duplicate
    items are listed once. Every row of `docs` produces an output row, even with a null or duplicate id. An empty
    benchmark matches nothing. Other columns are ignored.
    """
    matches = _find_contaminated_spans(docs, benchmark, window_words)
    n_words = F.size(split_words(F.col("text"), SEPARATORS)).cast("long")
    spans = spans_or_empty(F.col("spans"))
    return (
        docs.select("doc_id", *row_key(docs), n_words.alias("n_words"))
        .join(matches, ROW_KEY, "left")
        .select(
            "doc_id",
            "n_words",
            count_covered_words(spans).alias("n_hit"),
            spans.alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows for which `measure_contamination` finds no matches, preserving all columns."""
    return join_on_row_key(
        docs,
        _find_contaminated_spans(docs, benchmark, window_words).select(*ROW_KEY),
        "left_anti",
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove only the words matched by `measure_contamination` from `text`, preserving all rows and columns."""
    matches = _find_contaminated_spans(docs, benchmark, window_words)
    return join_on_row_key(docs, matches).select(
        columns_with_text(
            docs, remove_spans(docs["text"], matches["spans"], SEPARATORS)
        )
    )
