"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

Texts = Mapping[int, str | None]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(sequence: Sequence, size: int) -> list[tuple]:
    return [
        tuple(sequence[start : start + size])
        for start in range(len(sequence) - size + 1)
    ]


def _find_covered_positions(
    sequence: Sequence, size: int, ngram_counts: Counter
) -> set[int]:
    starts = [
        start
        for start, ngram in enumerate(windows(sequence, size))
        if ngram_counts[ngram] > 1
    ]
    return {start + offset for start in starts for offset in range(size)}


def remove_repeated_ngrams(texts: Sequence[str | None], size: int) -> list[list[str]]:
    """Return the words of each text that are not covered by an n-gram repeated in the corpus."""
    ngram_counts = Counter(
        ngram for text in texts for ngram in windows(words(text), size)
    )
    coverage = [
        (tokens, _find_covered_positions(tokens, size, ngram_counts))
        for tokens in map(words, texts)
    ]
    return [
        [word for i, word in enumerate(tokens) if i not in covered]
        for tokens, covered in coverage
    ]


def compute_text_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_repeated_words = len(
        _find_covered_positions(tokens, 5, Counter(windows(tokens, 5)))
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    fails_filter = len(tokens) < 10 or 100 * n_repeated_words > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        fails_filter,
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicates(
    texts: Texts, size: int, min_jaccard_pct: int = 80
) -> list[tuple]:
    tokens_by_doc = {doc_id: words(lower(text)) for doc_id, text in texts.items()}
    shingles = {
        doc_id: (
            set(map(hash, windows(tokens, min(size, len(tokens))))) if tokens else set()
        )
        for doc_id, tokens in tokens_by_doc.items()
    }
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingles.items(), 2)
        if a and 100 * min(len(a), len(b)) >= min_jaccard_pct * max(len(a), len(b))
        if 100 * (n_shared := len(a & b))
        >= min_jaccard_pct * (len(a) + len(b) - n_shared)
    ]
    return [
        (doc_id, len(shingles[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in find_connected_components(texts, edges).items()
    ]


def compute_benchmark_overlap(
    text: str | None, items: Sequence[tuple], size: int = 10
) -> tuple[int, int, list]:
    """Return the word count, the contaminated word count and the IDs of the matching benchmark items."""

    def tokenize(raw_text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(raw_text))

    tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        if ngram_size := min(size, len(tokenize(item_text))):
            item_ngrams = set(windows(tokenize(item_text), ngram_size))
            for start, ngram in enumerate(windows(tokens, ngram_size)):
                if ngram in item_ngrams:
                    matched_positions.update(range(start, start + ngram_size))
                    matched_ids.add(item_id)
    return len(tokens), len(matched_positions), sorted(matched_ids - {None})


def compute_unigram_scores(
    texts: Sequence[str | None], train_texts: Sequence[str | None]
) -> list[tuple]:
    """Return (token count, in-vocabulary count, training token count, smoothed log10 probability) for each text."""

    def tokenize(text: str | None) -> list:
        return [*words(lower(text)), None]

    token_counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = token_counts.total() + 0.5 * (len(token_counts) + 1)
    n_train_tokens = token_counts.total()
    counts_per_text = (
        [token_counts[token] for token in tokenize(text)] for text in texts
    )
    return [
        (
            len(counts),
            sum(map(bool, counts)),
            n_train_tokens,
            sum(math.log10((n + 0.5) / smoothed_total) for n in counts),
        )
        for counts in counts_per_text
    ]
