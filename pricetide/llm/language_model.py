"""Score documents with a hashed maximum-entropy language model trained on the corpus itself.

Tokens are ASCII-lowercased words, plus one end token per text. The most frequent tokens get a dedicated `maxent` slot.
The rest are hashed into shared slots by suffix, and split a slot's probability in proportion to their exact smoothed
counts. The model is therefore a normalized distribution over the full vocabulary, plus one unseen word per shared slot.

The vocabulary grows with the corpus, so it stays in a DataFrame. A bounded head of the most frequent tokens is
broadcast, so only the long tail needs a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.arrays import (
    split_batches_by_bytes,
    list_array,
    list_sums,
    lengths_to_offsets,
)
from pricetide.llm.maxent import MaxEntModel, ModelShape
from pricetide.llm.steps import store, store_with_metrics
from pricetide.llm.words import Words, affix_hashes

SMOOTHING = 0.5
# Words never contain whitespace, so this cannot collide with a real token.
_END_TOKEN = " "
_SUFFIX_BYTES = 2
# Training uses larger batches than scoring because duplicates within a batch are processed only once.
_TRAINING_BATCH_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for distributed training.

    Texts are split by hash into `phases` subsets. In each phase, all tasks start from the same weights and their
    updates are averaged. `head_tokens` caps the number of vocabulary entries to broadcast.
    """

    shape: ModelShape = ModelShape()
    phases: int = 3
    head_tokens: int = 2**17


def _tokenize(texts: pa.Array) -> Words:
    words = Words.of(texts, lower=True)
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([_END_TOKEN], words.vocabulary.type)]
    )
    codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    return Words(vocabulary, codes, lengths_to_offsets(words.counts + 1))


def _lookup_ranks(tokens: pa.Array, ranked_tokens: pa.Array) -> np.ndarray:
    """Return each token's index in `ranked_tokens`, or -1 if absent. `tokens` must be distinct."""
    indices = pc.index_in(ranked_tokens, tokens).fill_null(-1).to_numpy()
    ranks = np.full(len(tokens), -1)
    ranks[indices[indices >= 0]] = np.flatnonzero(indices >= 0)
    return ranks


def _assign_slots(
    tokens: pa.Array, frequent_tokens: pa.Array, shape: ModelShape
) -> np.ndarray:
    ranks = _lookup_ranks(tokens, frequent_tokens)
    suffix_buckets = affix_hashes(tokens, _SUFFIX_BYTES, at_end=True) % np.uint64(
        shape.slots - len(frequent_tokens)
    )
    return np.where(
        ranks >= 0, ranks, len(frequent_tokens) + suffix_buckets.astype(np.int64)
    ).astype(np.int32)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _TRAINING_BATCH_BYTES):
        tokens = _tokenize(batch["text"])
        yield pa.record_batch(
            {"token": tokens.vocabulary, "count": np.bincount(tokens.codes)}
        )


def _get_top_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` top tokens by descending count. A histogram finds the cutoff to avoid a global sort."""
    histogram = (
        counts.groupBy(F.floor(16 * F.log2("count")))
        .agg(F.min("count"), F.count("*"))
        .collect()
    )
    min_count, running_total = None, 0
    for _, bin_min, bin_size in sorted(histogram, reverse=True):
        if (running_total := running_total + bin_size) <= limit:
            min_count = bin_min
    head = counts.filter(F.col("count") >= F.lit(min_count)).toArrow()
    return head.sort_by([("count", "descending"), ("token", "ascending")])


def _compute_slot_mass(
    counts: DataFrame, frequent_tokens: pa.Array, shape: ModelShape
) -> np.ndarray:
    def sum_mass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mass = np.zeros(shape.slots)
        for batch in batches:
            slots = _assign_slots(batch["token"], frequent_tokens, shape)
            mass += np.bincount(
                slots, batch["count"].to_numpy() + SMOOTHING, shape.slots
            )
        yield pa.record_batch({"slot": np.flatnonzero(mass), "mass": mass[mass > 0]})

    sums = (
        counts.mapInArrow(sum_mass, "slot long, mass double")
        .groupBy("slot")
        .agg(F.sum("mass").alias("mass"))
        .toArrow()
    )
    mass = np.where(np.arange(shape.slots) < len(frequent_tokens), 0, SMOOTHING)
    mass[sums["slot"].to_numpy()] += sums["mass"].to_numpy()
    return mass


def _compute_averaged_update(
    texts: DataFrame,
    frequent_tokens: pa.Array,
    shape: ModelShape,
    mass: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Train each partition from `weights` and average the updates to each weight row, weighted by example count."""
    initial = texts.sparkSession.sparkContext.broadcast(weights)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = MaxEntModel(shape, mass, initial.value)
        for batch in split_batches_by_bytes(batches, _TRAINING_BATCH_BYTES):
            tokens = _tokenize(batch["text"])
            model.learn(
                _assign_slots(tokens.vocabulary, frequent_tokens, shape)[tokens.codes],
                tokens.counts,
            )
        rows = np.flatnonzero(model.examples)
        update = list_array(
            (model.weights[rows] - initial.value[rows]).ravel(),
            np.arange(len(rows) + 1) * shape.width,
        )
        yield pa.record_batch(
            {"row": rows, "examples": model.examples[rows], "change": update}
        )

    weighted_means = [
        F.sum(F.col("change")[i] * F.col("examples")) / F.sum("examples")
        for i in range(shape.width)
    ]
    updates = texts.mapInArrow(
        train_partition, "row long, examples long, change array<float>"
    )
    averaged = (
        updates.groupBy("row")
        .agg(F.array(*weighted_means).cast("array<float>").alias("change"))
        .toArrow()
    )
    initial.destroy()
    update = np.zeros_like(weights)
    update[averaged["row"].to_numpy()] = (
        pc.list_flatten(averaged["change"]).to_numpy().reshape(-1, shape.width)
    )
    return update


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: materialized token `counts`, the top tokens (`head`), and maximum-entropy slots and weights."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    head: pa.Table
    frequent: pa.Array
    shape: ModelShape
    mass: np.ndarray
    weights: np.ndarray

    @classmethod
    def train(
        cls, docs: DataFrame, settings: TrainingSettings = TrainingSettings()
    ) -> "LanguageModel":
        """Count all tokens in the `text` column, then train on them.

        Null text is treated as empty, and duplicate rows are counted each time. The weights vary slightly with
        partitioning; the counts do not. Empty input produces a uniform model.
        """
        texts, shape = docs.select("text"), settings.shape
        batch_counts = texts.mapInArrow(_count_tokens, "token string, count long")
        counts, totals = store_with_metrics(
            batch_counts.groupBy("token").agg(F.sum("count").alias("count")),
            tokens=F.sum("count"),
            distinct=F.count("*"),
        )
        head = _get_top_tokens(counts, settings.head_tokens)
        frequent_tokens = pa.array(
            head["token"][: shape.slots // 2].to_pylist(), pa.string()
        )
        mass = _compute_slot_mass(counts, frequent_tokens, shape)

        weights = np.zeros((shape.rows, shape.width), np.float32)
        # Each phase uses only a fraction of each partition, so coalesce several partitions into one task.
        n_tasks = max(1, ceil(texts.rdd.getNumPartitions() / settings.phases))
        for phase in range(settings.phases):
            phase_texts = texts.filter(
                F.pmod(F.xxhash64("text"), F.lit(settings.phases)) == phase
            ).coalesce(n_tasks)
            weights = weights + _compute_averaged_update(
                phase_texts, frequent_tokens, shape, mass, weights
            )
        return cls(
            counts,
            totals["tokens"] or 0,
            totals["distinct"],
            head,
            frequent_tokens,
            shape,
            mass,
            weights,
        )

    def _score_in_place(self, docs: DataFrame) -> DataFrame:
        """Compute the map-side score terms (context gain and head token sums) and return other tokens as `tail`."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.head, self.weights)
        )
        frequent_tokens = self.frequent
        shape = self.shape
        mass = self.mass

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            head, weights = broadcast_model.value
            model = MaxEntModel(shape, mass, weights)
            log_priors = np.log(mass / mass.sum())
            head_tokens = head["token"].combine_chunks()
            head_log_counts = np.append(
                np.log10(head["count"].to_numpy() / SMOOTHING + 1), 0
            )
            for batch in split_batches_by_bytes(batches):
                tokens = _tokenize(batch["text"])
                slots = _assign_slots(tokens.vocabulary, frequent_tokens, shape)[
                    tokens.codes
                ]
                gains = (
                    model.log_probabilities(slots, tokens.counts) - log_priors[slots]
                )
                ranks = _lookup_ranks(tokens.vocabulary, head_tokens)[tokens.codes]
                n_tail = list_sums(ranks < 0, tokens.offsets)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": tokens.counts,
                        "gain": list_sums(gains, tokens.offsets) / log(10),
                        "n_head": tokens.counts - n_tail,
                        "head_sum": list_sums(head_log_counts[ranks], tokens.offsets),
                        "tail": list_array(
                            tokens.vocabulary.take(tokens.codes[ranks < 0]),
                            lengths_to_offsets(n_tail),
                        ),
                    }
                )

        schema = "doc_id long, n_tokens long, gain double, n_head long, head_sum double, tail array<string>"
        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            score_partition, schema
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens` and the text's log10 probability for each row.

        `score` uses the full model; `base_score` uses only the smoothed unigram counts. Null or empty text is scored as
        a single end token. Every row is scored separately, even with a null or duplicate ID. Other columns are ignored.
        """
        partial_scores = store(
            self._score_in_place(docs).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        tail_counts = partial_scores.select(
            "row", F.explode("tail").alias("token")
        ).join(self.counts, "token")
        tail_sums = tail_counts.groupBy("row").agg(
            F.count("*").alias("n_tail"),
            F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("tail_sum"),
        )
        # Sum the logs of the smoothed token counts. An unseen token contributes only the smoothing term.
        log_counts = (
            F.col("n_tokens") * log10(SMOOTHING)
            + F.col("head_sum")
            + F.zeroifnull("tail_sum")
        )
        base_mass = self.train_tokens + SMOOTHING * (self.distinct_tokens + 1)
        return (
            partial_scores.drop("tail")
            .join(tail_sums, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_head") + F.zeroifnull("n_tail")).alias("n_known"),
                F.lit(self.train_tokens).cast("long").alias("train_tokens"),
                (log_counts - F.col("n_tokens") * log10(base_mass)).alias("base_score"),
                (
                    log_counts
                    - F.col("n_tokens") * log10(self.mass.sum())
                    + F.col("gain")
                ).alias("score"),
            )
        )
