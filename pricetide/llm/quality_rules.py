"""Quality rules using only built-in Spark functions: repetition metrics and a hashed n-gram likelihood ratio.

The ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Unigrams and
bigrams of words and punctuation runs are hashed into buckets. One multinomial over the buckets is fitted on trusted
texts and another on the full raw corpus. A text's score is the mean log ratio of its n-grams.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.columns import (
    WHITE_SPACE,
    has_words,
    let,
    to_char_class,
    index_sequence,
    split_words,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_SYMBOLS = "#*$%&|<>"
_PUNCTUATION = to_char_class(string.punctuation)
_TOKEN = f"[^{WHITE_SPACE}{_PUNCTUATION}]+|[{_PUNCTUATION}]+"


@dataclass(frozen=True)
class RatioSettings:
    """Likelihood ratio settings. `smoothing` is in trusted n-grams per bucket, and `threshold` in nats per n-gram.

    Typical text in a clean corpus scores about 0, so the threshold is set well below that.
    """

    buckets: int = 2**14
    smoothing: float = 4.0
    threshold: float = -0.25


def _hash_pairs(items: Column, distance: int) -> Column:
    """Hash each item with the one `distance` positions later, omitting trailing items that have no pair."""
    count = F.greatest(F.size(items) - distance, F.lit(0))
    return F.zip_with(
        F.slice(items, 1, count),
        F.slice(items, 1 + distance, count),
        lambda a, b: F.xxhash64(a, b),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a 5-gram that occurs more than once in the text."""

    def find_repeat_starts(hashes: Column, starts: Column) -> Column:
        def is_duplicate(_: Column, i: Column) -> Column:
            return (hashes[i] == F.get(hashes, i - 1)) | (
                hashes[i] == F.get(hashes, i + 1)
            )

        return F.sort_array(F.filter(starts, is_duplicate))

    def count_covered(starts: Column) -> Column:
        span_lengths = F.transform(
            starts, lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(5))
        )
        return F.aggregate(span_lengths, F.lit(0), lambda acc, x: acc + x)

    def count_repeated(ngrams: Column) -> Column:
        ordered = F.sort_array(
            F.arrays_zip(
                ngrams.alias("hash"), index_sequence(F.size(ngrams)).alias("start")
            )
        )
        starts = let(
            ordered,
            lambda pairs: let(
                pairs["hash"], lambda hashes: find_repeat_starts(hashes, pairs["start"])
            ),
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams),
            let(starts, count_covered),
        ).otherwise(0)

    four_grams = let(_hash_pairs(words, 1), lambda bigrams: _hash_pairs(bigrams, 2))
    return let(let(four_grams, lambda hashes: _hash_pairs(hashes, 1)), count_repeated)


def text_metrics(text: Column) -> Column:
    """Return a struct of `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words` (all 0 for null)."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), has_words)

    def build_metrics(words: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.octet_length(F.regexp_replace(text, f"[^{_SYMBOLS}]+", "")),
            "n_dup_lines": let(
                lines,
                lambda non_blank: F.size(non_blank)
                - F.size(F.array_distinct(non_blank)),
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return let(split_words(text), build_metrics)


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN), 0)


def _next_tokens(tokens: Column) -> Column:
    """Shift the tokens left by one, padding the end with an empty string."""
    return F.slice(F.array_append(tokens, ""), 2, F.size(tokens))


def _ngram_buckets(token: Column, next_token: Column, n_buckets: int) -> list[Column]:
    return [
        F.pmod(F.hash(*ngram), F.lit(n_buckets))
        for ngram in ([token], [token, next_token])
    ]


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, settings: RatioSettings = RatioSettings()
) -> list[float]:
    """Return each bucket's log ratio of trusted to raw probability, computed over both datasets in full.

    Each task shuffles at most one row per bucket, and the driver collects a single row with one value per bucket. Both
    multinomials are smoothed in the same proportion, so an empty bucket has a ratio of 1. If either dataset has no
    n-grams, all ratios are 1.
    """
    texts = trusted.select("text", F.lit(1).alias("is_trusted")).union(
        raw.select("text", F.lit(0))
    )
    tokens = texts.select("is_trusted", _tokenize(F.col("text")).alias("token"))
    # Use an outer explode: for an inner one, Spark adds a filter that would tokenize the text a second time.
    pairs = tokens.select(
        "is_trusted",
        F.inline_outer(
            F.arrays_zip("token", _next_tokens(F.col("token")).alias("next"))
        ),
    )
    buckets = F.explode_outer(
        F.array(*_ngram_buckets(F.col("token"), F.col("next"), settings.buckets))
    ).alias("bucket")
    bucket_counts = (
        pairs.filter(F.col("token").isNotNull())
        .select("is_trusted", buckets)
        .groupBy("bucket")
        .agg(
            F.sum("is_trusted").alias("trusted"),
            F.sum(1 - F.col("is_trusted")).alias("raw"),
        )
    )
    all_buckets = raw.sparkSession.range(settings.buckets).withColumnRenamed(
        "id", "bucket"
    )
    counts = (
        all_buckets.join(bucket_counts, "bucket", "left")
        .fillna(0)
        .agg(
            F.sort_array(F.collect_list(F.struct("bucket", "trusted", "raw"))).alias(
                "buckets"
            ),
            F.try_divide(F.sum("trusted"), F.sum("raw")).alias("scale"),
        )
    )

    def compute_log_ratio(bucket: Column) -> Column:
        ratio = (bucket["trusted"] + settings.smoothing) / (
            bucket["raw"] * F.col("scale") + settings.smoothing
        )
        return F.coalesce(F.round(F.ln(ratio), 6), F.lit(0.0))

    return counts.select(F.transform("buckets", compute_log_ratio)).collect()[0][0]


def mean_log_ratio(text: Column, log_ratios: list[float]) -> Column:
    """Return the text's mean log-likelihood ratio per n-gram, or null if it has no n-grams."""
    # The string is parsed once, during plan optimization. A list literal would need one JVM call per element.
    lookup_table = F.split(F.lit(" ".join(map(repr, log_ratios))), " ").cast(
        "array<double>"
    )

    def score_ngrams(token: Column, next_token: Column) -> Column:
        unigram_bucket, bigram_bucket = _ngram_buckets(
            token, next_token, len(log_ratios)
        )
        return lookup_table[unigram_bucket] + lookup_table[bigram_bucket]

    def compute_mean(tokens: Column) -> Column:
        token_scores = F.zip_with(tokens, _next_tokens(tokens), score_ngrams)
        total = F.aggregate(token_scores, F.lit(0.0), lambda acc, x: acc + x)
        return F.try_divide(total, 2 * F.size(tokens))

    return let(_tokenize(text), compute_mean)


def with_quality_flags(
    docs: DataFrame, trusted: DataFrame, settings: RatioSettings = RatioSettings()
) -> DataFrame:
    """Add the `text_metrics` columns, `base_failed`, `log_ratio` (`trusted` versus all of `docs`) and `kept`.

    A text fails the base rules if it has fewer than 10 words or more than 20% of its words are in repeated 5-grams. It
    is kept if it passes those rules and its ratio is at or above the threshold. No sampling is used, and scoring
    requires no shuffle.

    Null or empty text fails with a null ratio. If `trusted` is empty, only the base rules apply. Duplicate rows are
    counted each time and get identical results. Input columns pass through unless an output column has the same name.
    """
    log_ratios = fit_log_ratios(trusted, docs, settings)
    metrics = text_metrics(F.col("text"))
    ratio = mean_log_ratio(F.col("text"), log_ratios)
    # A one-element generator is an optimization barrier: it stops a later filter on `kept` recomputing both results.
    results = F.inline_outer(F.array(F.struct(metrics, ratio))).alias(
        "measures", "ratio"
    )
    scored = docs.select(F.struct("*").alias("own"), results)
    output_cols = {
        name: F.col("measures")[name]
        for name in scored.schema["measures"].dataType.names
    }
    is_repetitive = (
        100 * output_cols["n_repeat_words"]
        > MAX_REPEAT_PERCENT * output_cols["n_words"]
    )
    base_failed = (output_cols["n_words"] < MIN_WORDS) | is_repetitive
    is_kept = ~base_failed & (F.col("ratio") >= settings.threshold)
    output_cols |= {
        "base_failed": base_failed,
        "kept": is_kept,
        "log_ratio": F.col("ratio"),
    }
    passthrough_cols = {
        name: F.col("own")[name]
        for name in docs.columns
        if name.lower() not in output_cols
    }
    return scored.select(
        *(value.alias(name) for name, value in (passthrough_cols | output_cols).items())
    )
