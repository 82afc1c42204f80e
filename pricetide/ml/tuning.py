"""Grid search for the smallest forest whose validation error is close to that of the largest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pricetide.functions.holdout import is_validation_row
from pricetide.functions.metrics import mae
from pricetide.ml.forecaster import get_training_rows
from pricetide.ml.forest import ForestSettings, PriceForestEstimator, get_forest_model
from pricetide.sources.tables import create_small_dataframe

_RESULT_SCHEMA = "trees int, depth int, node_count long, validation_rows long, mae double, mae_ratio double, is_chosen boolean"


def tune_forest(
    df: DataFrame,
    tree_counts: Sequence[int] = (5, 25, ForestSettings.trees),
    depths: Sequence[int] = (2, 5, ForestSettings.depth),
    tolerance: float = 0.02,
) -> DataFrame:
    """Return the validation MAE for each combination of tree count and depth.

    `is_chosen` marks the forest with the fewest nodes whose MAE is at most `1 + tolerance` times the largest forest's.
    The validation set is one fold of the training data, so test rows do not influence model selection.
    """
    spark = df.sparkSession
    train_validation_df = get_training_rows(df)
    train_df = train_validation_df.filter(~is_validation_row())
    validation_df = train_validation_df.filter(is_validation_row())
    if train_df.isEmpty() or not (validation_rows := validation_df.count()):
        return create_small_dataframe(spark, [], _RESULT_SCHEMA)

    node_counts, errors = {}, {}
    for num_trees in sorted(tree_counts):
        for depth, model in (
            PriceForestEstimator(ForestSettings(num_trees))
            .fit_depths(train_df, sorted(depths))
            .items()
        ):
            node_counts[num_trees, depth] = get_forest_model(model).totalNumNodes
            errors[num_trees, depth] = (
                model.transform(validation_df).agg(mae("prediction")).collect()[0][0]
            )

    baseline_error = errors[max(errors)]
    chosen_size = min(
        (
            size
            for size, error in errors.items()
            if error <= (1 + tolerance) * baseline_error
        ),
        key=node_counts.get,
    )
    records = [
        (
            *size,
            node_counts[size],
            validation_rows,
            error,
            error / baseline_error if baseline_error else None,
            size == chosen_size,
        )
        for size, error in errors.items()
    ]
    return create_small_dataframe(spark, records, _RESULT_SCHEMA)
