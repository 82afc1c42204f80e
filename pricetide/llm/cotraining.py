"""Document quality classification with co-training (Blum and Mitchell, 1998).

A text-view classifier and a page-view classifier are first trained on the labelled documents. In each round, both
score all unlabelled documents, and a sample of each one's confident predictions becomes pseudo-labels for the other.
Each classifier is calibrated on held-out labels, and their calibrated log odds are combined into the final score.

Only a bounded training sample is collected to the driver. Scoring covers every document without shuffling text.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.arrays import split_batches_by_bytes, list_array
from pricetide.llm.columns import has_words
from pricetide.llm.logistic import (
    FeatureSets,
    SetClassifier,
    fit_logistic,
    prior_logit,
    sigmoid,
)
from pricetide.llm.steps import store
from pricetide.llm.views import VIEWS, metadata_hashes, extract_view_features
from pricetide.sources.scratch import scratch_scope

_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training parameters. `max_labelled` caps the labelled sample, which is selected by a hash of the id.

    In each of the `exchanges` rounds, each view labels about `pseudo_labels` documents per target for the other view,
    matching the labelled class distribution. Only predictions with a probability of at least `confidence` are used.
    """

    metadata: Sequence[str] = ("source", "lang", "n_chars")
    max_labelled: int = 8_000
    exchanges: int = 2
    pseudo_labels: int = 400
    confidence: float = 0.97
    max_features: int = 400


@dataclass(frozen=True)
class TwoViewClassifier:
    """Calibrated per-view classifiers for one target, with the weights and intercept that combine their log odds."""

    views: Mapping[str, SetClassifier]
    blend: np.ndarray
    positive_share: float

    @classmethod
    def fit(
        cls, examples: pa.Table, target: str, max_features: int
    ) -> "TwoViewClassifier":
        """Train each view on the non-null `<target>_for_<view>` labels and calibrate it on `<target>_held_out`."""

        def get_features_and_labels(
            view: str, label_column: str
        ) -> tuple[FeatureSets, np.ndarray]:
            rows = examples.select([view, label_column]).drop_null()
            return rows[view], rows[label_column].to_numpy().astype(float)

        classifiers, logits = {}, []
        for view in VIEWS:
            features, labels = get_features_and_labels(view, f"{target}_held_out")
            classifiers[view] = SetClassifier.fit(
                *get_features_and_labels(view, f"{target}_for_{view}"), max_features
            ).calibrated(features, labels)
            logits.append(classifiers[view].logits(features))
        prior = prior_logit(pc.drop_null(examples[target]).to_numpy())
        # If the views were conditionally independent given the class, their log odds would sum, counting the prior once.
        blend = fit_logistic(
            np.column_stack(logits), labels, np.array([1.0, 1.0, -prior])
        )
        return cls(classifiers, blend, float(sigmoid(prior)))

    def chances(self, features: Mapping[str, pa.ListArray]) -> list[np.ndarray]:
        """Return the combined positive-class probabilities, followed by those of each view."""
        logits = [self.views[view].logits(features[view]) for view in VIEWS]
        return [
            sigmoid(values)
            for values in (self.blend[:-1] @ logits + self.blend[-1], *logits)
        ]


Models = Mapping[str, TwoViewClassifier]


def _score_names(targets: Sequence[str]) -> list[str]:
    return [
        f"{target}{suffix}_score"
        for target in targets
        for suffix in ("", *(f"_{view}" for view in VIEWS))
    ]


def _build_score_columns(
    docs: DataFrame, models: Models, settings: CoTrainingSettings
) -> dict[str, Column]:
    score_names = _score_names(list(models))

    @F.arrow_udf("array<double>")
    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, metadata in batches:
            batch_scores = [np.zeros((0, len(score_names)))]
            for batch in split_batches_by_bytes(
                [pa.record_batch({"text": texts, "metadata": metadata})]
            ):
                features = extract_view_features(batch["text"], batch["metadata"])
                batch_scores.append(
                    np.concatenate(
                        [model.chances(features) for model in models.values()]
                    ).T
                )
            yield list_array(
                np.concatenate(batch_scores).ravel(),
                np.arange(len(texts) + 1) * len(score_names),
            )

    scores = score(docs["text"], metadata_hashes(docs, settings.metadata))
    return {name: scores[i] for i, name in enumerate(score_names)}


def _collect_examples(
    docs: DataFrame, sample: DataFrame, settings: CoTrainingSettings
) -> pa.Table:
    """Collect `sample` joined with its documents' features. It must be bounded and have one row per `doc_id`."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **extract_view_features(batch["text"], batch["metadata"]),
                }
            )

    sample = F.broadcast(store(sample))
    metadata = metadata_hashes(docs, settings.metadata).alias("metadata")
    inputs = docs.select(docs["doc_id"].cast("long"), "text", metadata).join(
        sample, "doc_id", "left_semi"
    )
    features = inputs.mapInArrow(
        extract_features, "doc_id long, text array<int>, page array<int>"
    )
    deduplicated = (
        features.groupBy("doc_id")
        .agg(F.max(F.struct(*VIEWS)).alias("views"))
        .select("doc_id", "views.*")
    )
    examples = deduplicated.join(sample, "doc_id").toArrow().sort_by("doc_id")
    # Otherwise Arrow retains the unsorted copy's memory while training allocates its own arrays.
    pa.default_memory_pool().release_unused()
    return examples


def _sample_labels(
    docs: DataFrame, labels: DataFrame, targets: Sequence[str], limit: int
) -> DataFrame:
    """Sample labels for documents in `docs`. Conflicting labels and values other than 0 or 1 are treated as null."""
    valid_labels = {
        target: F.when(F.col(target).cast("int").isin(0, 1), F.col(target).cast("int"))
        for target in targets
    }
    label_aggs = [
        F.when(F.min(label) == F.max(label), F.min(label)).alias(target)
        for target, label in valid_labels.items()
    ]
    doc_labels = (
        labels.groupBy("doc_id").agg(*label_aggs).dropna("all", subset=list(targets))
    )
    sample = (
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    is_held_out = F.pmod(F.hash("doc_id"), F.lit(_CALIBRATION_FOLDS)) == 0
    splits = {
        "held_out": is_held_out,
        **{f"for_{view}": ~is_held_out for view in VIEWS},
    }
    return sample.withColumns(
        {
            f"{target}_{split}": F.when(in_split, F.col(target))
            for target in targets
            for split, in_split in splits.items()
        }
    )


def _generate_pseudo_labels(
    scored: DataFrame, models: Models, settings: CoTrainingSettings
) -> DataFrame:
    """Sample each view's high-confidence predictions as pseudo-labels for the other view."""
    pseudo_labels, label_columns = None, []
    for target, model in models.items():
        for teacher, student in (VIEWS, VIEWS[::-1]):
            score = F.col(f"{target}_{teacher}_score")
            label_columns.append(f"{target}_for_{student}")
            for label, confidence, prior in (
                (1, score, model.positive_share),
                (0, 1 - score, 1 - model.positive_share),
            ):
                candidates = scored.filter(confidence >= settings.confidence).orderBy(
                    F.xxhash64("doc_id"), "doc_id"
                )
                sample = candidates.limit(ceil(prior * settings.pseudo_labels))
                sample = sample.select(
                    "doc_id",
                    F.lit(label_columns[-1]).alias("column"),
                    F.lit(label).alias("label"),
                )
                pseudo_labels = (
                    sample if pseudo_labels is None else pseudo_labels.union(sample)
                )
    return pseudo_labels.groupBy("doc_id").pivot("column", label_columns).max("label")


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str],
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> Models:
    """Train a classifier for each 0/1 column of `labels` listed in `targets`. All targets share the corpus scans."""
    with scratch_scope():
        examples = _collect_examples(
            docs, _sample_labels(docs, labels, targets, settings.max_labelled), settings
        )
        for _ in range(settings.exchanges):
            models = {
                target: TwoViewClassifier.fit(examples, target, settings.max_features)
                for target in targets
            }
            scores = [
                column.alias(name)
                for name, column in _build_score_columns(docs, models, settings).items()
            ]
            used_ids = F.broadcast(
                docs.sparkSession.createDataFrame(examples.select(["doc_id"]))
            )
            scored = docs.join(used_ids, "doc_id", "left_anti").select(
                "doc_id", *scores
            )
            unlabelled = store(
                store(scored).join(
                    labels.dropna("all", subset=list(targets)), "doc_id", "left_anti"
                )
            )
            new_examples = _collect_examples(
                docs, _generate_pseudo_labels(unlabelled, models, settings), settings
            )
            examples = pa.concat_tables(
                [examples, new_examples], promote_options="default"
            )
    return {
        target: TwoViewClassifier.fit(examples, target, settings.max_features)
        for target in targets
    }


def _build_quality_columns(
    docs: DataFrame, labels: DataFrame, settings: CoTrainingSettings
) -> dict[str, Column]:
    scores = _build_score_columns(
        docs, co_train(docs, labels, ("quality", "toxic"), settings), settings
    )
    is_acceptable = (scores["quality_score"] >= 0.5) & (scores["toxic_score"] <= 0.5)
    return scores | {"kept": has_words(docs["text"]) & is_acceptable}


def with_quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Train on the `quality` and `toxic` labels and add `<label>_score`, `<label>_<view>_score` and `kept` to all rows.

    A document is kept if it has at least one word, `quality_score` >= 0.5 and `toxic_score` <= 0.5. Null or empty
    texts are never kept; if there are no labels, all other documents are. Null labels are ignored, null metadata is
    treated as a distinct value, and rows with a null id are scored but not used for training. Duplicate rows count
    once in training and get identical scores. Texts are never truncated. Other columns are preserved unless their
    names collide with an output column.
    """
    return docs.withColumns(_build_quality_columns(docs, labels, settings))


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Return the rows that `with_quality_scores` marks as `kept`, preserving the input schema."""
    return docs.filter(_build_quality_columns(docs, labels, settings)["kept"])
