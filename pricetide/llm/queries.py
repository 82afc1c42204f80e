"""Named queries over a data directory containing the `documents`, `labels`, `benchmark` and `pages` tables.

Each query applies one operator to a full table. When the operator returns texts or ids, the query reports their digests
so that two runs can be compared without transferring the corpus. When a result can be expressed in plain SQL, a
`<QUERY>_SQL` constant next to the query holds the DuckDB equivalent.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm import bpe
from pricetide.llm.bottom_k import SimilaritySettings
from pricetide.llm.columns import split_words
from pricetide.llm.cotraining import with_quality_scores
from pricetide.llm.decontamination import measure_contamination
from pricetide.llm.html_text import extract_main_text
from pricetide.llm.language_model import LanguageModel
from pricetide.llm.near_duplicates import near_duplicate_groups
from pricetide.llm.pieces import resolve_tokenizer_path
from pricetide.llm.quality_rules import with_quality_flags
from pricetide.llm.substrings import with_repeats_removed
from pricetide.llm.token_counts import with_token_counts
from pricetide.operators.skew import stage_for_join
from pricetide.sources.tables import table_path

BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"
WORD_LEVEL_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _digest(strings: Column, separator: str) -> Column:
    return F.sha2(F.concat_ws(separator, strings), 256)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_LEVEL_VOCABULARY)
    encoded = bpe.encode(
        read(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_path
    ).withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": _digest(F.col("ids").cast("array<string>"), ","),
        }
    )
    decoded = bpe.decode(encoded, tokenizer_path)
    return decoded.select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, with a count and digest of the matching items."""
    return measure_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.sort_array(F.col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


_NORMALISED_WORDS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
    WITH docs AS (SELECT doc_id, {_NORMALISED_WORDS} AS words FROM documents),
    items AS (SELECT item_id, {_NORMALISED_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
    wanted AS (
        SELECT item_id, size, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
        FROM items WHERE size > 0),
    seen AS (
        SELECT doc_id, place,
               list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS place
        FROM seen JOIN wanted ON ahead[1] = run[1] AND ahead[:size] = run)
    SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    counts = with_token_counts(docs, resolve_tokenizer_path(WORD_LEVEL_VOCABULARY))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    return extract_main_text(
        read(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it resembles those labelled high-quality and non-toxic."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    good_labels = read(spark, data_dir, "labels").filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    )
    reference_docs = docs.join(
        stage_for_join(good_labels.select("doc_id")).rows, "doc_id", "left_semi"
    )
    return with_quality_flags(docs, reference_docs).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 80% similarity threshold on four-word shingles."""
    return near_duplicate_groups(
        read(spark, data_dir, "documents"),
        SimilaritySettings(shingle_words=4, percent=80),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as repeats of 35 or more words, with a digest of the remaining words."""
    cleaned = with_repeats_removed(
        read(spark, data_dir, "documents").select("doc_id", "text"), min_words=35
    )
    return cleaned.withColumn("kept", split_words(F.col("text"))).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        _digest(F.col("kept"), " ").alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
    WITH words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)),
    runs AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead AS size FROM words
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
    judged AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
        FROM (SELECT doc_id, word, place, size = 35 AND count(*) OVER (PARTITION BY run) > 1 AS repeats FROM runs))
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities, combined and per co-trained view."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id", "text", "source", "lang", "n_chars"
    )
    return with_quality_scores(docs, read(spark, data_dir, "labels")).drop(
        *docs.columns[1:]
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on 80% of the corpus."""
    docs = read(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    scores = LanguageModel.train(docs.filter(~is_held_out)).score(docs)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])
