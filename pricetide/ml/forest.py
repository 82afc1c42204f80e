"""Random forest that predicts the next close, fitted on the full training set with one bootstrap sample per tree.

The trees split on binned features and have limited depth. With absolute prices, both bins and depth go to separating
tickers, and a few expensive tickers exhaust them. Price features and the target are therefore normalized by each
row's own price level, so a leaf generalizes across tickers regardless of price.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, sqrt

import numpy as np
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.holdout import SEED
from pricetide.functions.numbers import to_double_literal
from pricetide.ml.bagging import build_bagged_blocks, compute_bin_edges
from pricetide.ml.tree_model import as_mllib_model
from pricetide.ml.tree_scoring import BatchScoredForest
from pricetide.ml.trees import Node, grow_trees
from pricetide.schemas import FEATURES, PRICE_COLUMNS

_IN_DOLLARS = (*PRICE_COLUMNS, "sma")
# Prices use a log scale that becomes linear below this threshold, so it is defined for zero and negative prices.
_LINEAR_BELOW = to_double_literal(1e-3)
_TREE_MEAN = "tree_mean"
_MAX_ROWS_PER_TASK = 2_000_000
_MAX_ROWS_PER_HISTOGRAM = 8_000_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    `bins` applies to every feature. With `relative=False`, trees use absolute prices and need far more bins and depth.
    """

    trees: int = 100
    depth: int = 8
    bins: int = 64
    min_leaf_rows: int = 5
    seed: int = SEED
    relative: bool = True

    def __post_init__(self) -> None:
        if self.trees < 1 or self.depth < 0 or self.bins < 2 or self.min_leaf_rows < 1:
            raise ValueError(
                f"A forest needs a tree, two bins, a row per leaf and no negative depth, not {self}."
            )


def _log_price_sql(price: str) -> str:
    return f"asinh({price} / {_LINEAR_BELOW})"


def _median_price_sql() -> str:
    """Build SQL for the log-scaled upper median of a bar's four prices, which is robust to a single bad price."""
    first_pair = ", ".join(PRICE_COLUMNS[:2])
    second_pair = ", ".join(PRICE_COLUMNS[2:])
    return _log_price_sql(
        f"greatest(least({first_pair}), least({second_pair}), least(greatest({first_pair}), greatest({second_pair})))"
    )


def _relative_price_sql(price: str) -> str:
    """Build SQL for the approximate relative offset from the bar's median, damping outliers that would bias a leaf."""
    return f"asinh({_log_price_sql(price)} - {_median_price_sql()})"


def _absolute_price_sql(relative: str) -> str:
    return f"sinh(sinh({relative}) + {_median_price_sql()}) * {_LINEAR_BELOW}"


def get_forest_model(model: PipelineModel) -> RandomForestRegressionModel:
    return model.stages[-2]


def with_batch_scoring(model: PipelineModel) -> PipelineModel:
    """Enable batch scoring for the forest stage of a `PriceForestEstimator` model, leaving other stages unchanged."""

    def is_price_forest(stage: Transformer) -> bool:
        return (
            isinstance(stage, RandomForestRegressionModel)
            and stage.getPredictionCol() == _TREE_MEAN
        )

    remaining_stages = [
        (
            BatchScoredForest.of(stage, previous_stage.getInputCols())
            if is_price_forest(stage)
            else stage
        )
        for previous_stage, stage in pairwise(model.stages)
    ]
    return PipelineModel([*model.stages[:1], *remaining_stages])


def feature_importances(model: PipelineModel) -> dict[str, float]:
    """Return each feature's share of the variance reduction across all splits."""
    return dict(
        zip(
            FEATURES,
            get_forest_model(model).featureImportances.toArray().tolist(),
            strict=True,
        )
    )


class PriceForestEstimator(Estimator):
    """Fits bootstrapped trees with every feature eligible at each split. The model consists of MLlib stages only."""

    def __init__(self, settings: ForestSettings | None = None) -> None:
        super().__init__()
        self.settings = settings or ForestSettings()

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        return self.fit_depths(dataset, [self.settings.depth])[self.settings.depth]

    def fit_depths(
        self, dataset: DataFrame, depths: Sequence[int]
    ) -> dict[int, PipelineModel]:
        """Return one model per depth by training the deepest forest once and truncating its trees."""
        encode, decode = (
            (_relative_price_sql, _absolute_price_sql)
            if self.settings.relative
            else (str, str)
        )
        input_exprs = {
            f"{name}_input": encode(name) if name in _IN_DOLLARS else name
            for name in FEATURES
        }
        select_list = ", ".join(
            f"{expr} AS {name}" for name, expr in input_exprs.items()
        )
        preprocessor = SQLTransformer(
            statement=f"SELECT *, {select_list} FROM __THIS__"
        )
        assembler = VectorAssembler(inputCols=list(input_exprs), outputCol="inputs")

        row_count, min_target, max_target = dataset.agg(
            F.count("*"), F.min("target"), F.max("target")
        ).collect()[0]
        examples = _repartition_deterministically(
            dataset.select(*FEATURES, "target"), row_count
        ).withColumn("label", F.expr(encode("target")))
        encoded_df = preprocessor.transform(examples).select(
            *(F.col(name).cast("double") for name in (*input_exprs, "label"))
        )
        roots, edges = self._grow(encoded_df, row_count, max(depths))
        clipped_sql = f"least(greatest({decode(_TREE_MEAN)}, {to_double_literal(min_target)}), {to_double_literal(max_target)})"
        postprocessor = SQLTransformer(
            statement=f"SELECT *, {clipped_sql} AS prediction FROM __THIS__"
        )
        spark = dataset.sparkSession
        forests = {
            depth: as_mllib_model(spark, roots, edges, self._as_params(depth))
            for depth in depths
        }
        return {
            depth: with_batch_scoring(
                PipelineModel([preprocessor, assembler, forest, postprocessor])
            )
            for depth, forest in forests.items()
        }

    def _grow(
        self, examples: DataFrame, rows: int, depth: int
    ) -> tuple[list[Node], list[np.ndarray]]:
        """Train the trees and return their root nodes and the bin edges.

        Every task sends a histogram per node, so use at most one task per core unless that exceeds the row limit.
        """
        settings = self.settings
        cores = examples.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(
            _partitions(rows), cores * ceil(rows / (cores * _MAX_ROWS_PER_HISTOGRAM))
        )
        with _cached(examples):
            edges = compute_bin_edges(
                examples.drop("label"), rows, settings.bins, settings.seed
            )
            with _cached(
                build_bagged_blocks(
                    examples, edges, settings.trees, settings.seed, num_tasks
                )
            ) as blocks_df:
                return (
                    grow_trees(
                        blocks_df, edges, settings.trees, depth, settings.min_leaf_rows
                    ),
                    edges,
                )

    def _as_params(self, depth: int) -> dict[str, object]:
        return {
            "featuresCol": "inputs",
            "predictionCol": _TREE_MEAN,
            "numTrees": self.settings.trees,
            "maxDepth": depth,
            "maxBins": self.settings.bins,
            "minInstancesPerNode": self.settings.min_leaf_rows,
            "featureSubsetStrategy": "all",
            "bootstrap": True,
            "impurity": "variance",
            "seed": self.settings.seed,
        }


@contextmanager
def _cached(frame: DataFrame) -> Iterator[DataFrame]:
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def _partitions(rows: int) -> int:
    return ceil(max(sqrt(rows) / 50, rows / _MAX_ROWS_PER_TASK))


def _repartition_deterministically(examples: DataFrame, rows: int) -> DataFrame:
    """Partition and sort by row values alone so the bootstrap, which is seeded per partition, is reproducible."""
    return examples.repartition(
        _partitions(rows), *examples.columns
    ).sortWithinPartitions(*examples.columns)
