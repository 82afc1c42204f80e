"""Tests that each pipeline stage removes the injected content it targets and leaves clean documents unchanged."""

import random
import shutil

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pricetide.llm import queries
from pricetide.llm.pieces import resolve_tokenizer_path
from pricetide.llm.steps import store
from pricetide.sources.tables import create_small_dataframe
from tests.llm import brute_force, corpus

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN, JUNK, ORIGINAL, COPY, NEAR_COPY, QUOTING, QUOTING_TOO, LEAKING = range(
    10**6, 10**6 + 8
)


@pytest.fixture
def planted(spark, sample_dir, tmp_path) -> dict[int, str]:
    """Write the sample tables plus synthetic documents built from high-quality ones; return the added texts by ID."""
    rng = random.Random(9)
    sample_docs = corpus.read_records(sample_dir, "documents")
    clean_ids = {
        row["doc_id"]
        for row in corpus.read_records(sample_dir, "labels")
        if row["quality"] and not row["toxic"]
    }
    words = [
        word
        for row in sample_docs
        if row["doc_id"] in clean_ids and row["lang"] == "en"
        for word in row["text"].split()
    ]
    clean, original, passage, *other_texts = (
        " ".join(rng.choices(words, k=120)) for _ in range(6)
    )
    benchmark_text = max(
        (row["text"] for row in corpus.read_records(sample_dir, "benchmark")), key=len
    )
    texts = {
        CLEAN: clean,
        JUNK: "$$$ ".join(rng.choices(words, k=120)),
        ORIGINAL: original,
        COPY: original,
        NEAR_COPY: f"{original} the end",
        QUOTING: f"{other_texts[0]}\n{passage}",
        QUOTING_TOO: f"{passage}\n{other_texts[1]}",
        LEAKING: f"{other_texts[2]} {' '.join(benchmark_text.split()[:15])}",
    }
    rows = [tuple(row.values()) for row in sample_docs]
    rows += [(doc_id, text, "en", "src1", len(text)) for doc_id, text in texts.items()]
    corpus.write(
        tmp_path,
        "documents",
        create_small_dataframe(
            spark, [*rows, (-1, None, None, None, None)], DOCUMENTS_SCHEMA
        ),
    )
    for table_name in ("labels", "benchmark"):
        shutil.copyfile(
            sample_dir / f"{table_name}.parquet", tmp_path / f"{table_name}.parquet"
        )
    return texts


def test_chained_stages_produce_expected_output(spark, planted, tmp_path):
    docs_df, stage_outputs = queries.read(spark, str(tmp_path), "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, store(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        assert docs_df.filter("n_chars != length(text)").isEmpty()
        stage_outputs.append({row.doc_id: row.text for row in docs_df.collect()})
    filtered, deduplicated, trimmed, decontaminated = stage_outputs

    assert planted.keys() - filtered.keys() == {JUNK}
    assert deduplicated == {
        doc_id: filtered[doc_id]
        for doc_id, _, _, is_kept in brute_force.find_near_duplicates(filtered, size=5)
        if is_kept
    }
    assert planted.keys() - deduplicated.keys() == {JUNK, COPY, NEAR_COPY}
    remaining_words = zip(
        deduplicated,
        brute_force.remove_repeated_ngrams(list(deduplicated.values()), size=50),
        strict=True,
    )
    assert {doc_id: brute_force.words(text) for doc_id, text in trimmed.items()} == {
        doc_id: words for doc_id, words in remaining_words if words
    }
    assert [len(trimmed[doc_id].split()) for doc_id in (QUOTING, QUOTING_TOO)] == [
        120,
        120,
    ]
    assert planted.keys() - decontaminated.keys() == {JUNK, COPY, NEAR_COPY, LEAKING}
    assert [decontaminated[doc_id] for doc_id in (CLEAN, ORIGINAL)] == [
        planted[CLEAN],
        planted[ORIGINAL],
    ]

    tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(queries.BYTE_LEVEL_VOCABULARY)
    )
    encoded = corpus_pipeline.encode_tokens(spark, docs_df, str(tmp_path)).collect()
    expected = {
        doc_id: tokenizer.encode(text).ids for doc_id, text in decontaminated.items()
    }
    assert {row.doc_id: row.ids for row in encoded} == expected


@pytest.mark.usefixtures("planted")
def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark,
        corpus.write(
            tmp_path, "documents", create_small_dataframe(spark, [], DOCUMENTS_SCHEMA)
        ),
    )
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "lang", "source", "n_chars", "ids", "n_tokens"],
        0,
    )
