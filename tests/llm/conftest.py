from pathlib import Path

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def sample_dir(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def texts(sample_dir) -> dict[int, str | None]:
    """Return the sample texts, the edge-case texts, and one text over 2 MB made of most of the samples reversed."""
    sample_texts = [row["text"] for row in corpus.read_records(sample_dir, "documents")]
    return dict(
        enumerate(
            [
                *sample_texts,
                *corpus.EDGE_CASE_TEXTS,
                " ".join(text[::-1] for text in sample_texts[:900]),
            ],
            start=2**33,
        )
    )


@pytest.fixture(scope="session")
def texts_dir(spark, texts, tmp_path_factory) -> str:
    return corpus.write(
        tmp_path_factory.mktemp("texts"),
        "documents",
        corpus.create_docs_df(spark, texts.items()),
    )
