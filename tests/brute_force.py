"""Single-node reference implementations used to validate the distributed models."""

import hashlib

import numpy as np
import pandas as pd

from pricetide.plans.common_sql import DAILY_LABELLED
from pricetide.schemas import FEATURES
from tests.support import run_sql


def table(data_dir, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, f"FROM ({sql})").to_pandas()


def add_split_columns(rows: pd.DataFrame) -> pd.DataFrame:
    split_keys = (
        f"42|{ticker}|{day}"
        for ticker, day in zip(rows["name"], rows["date"], strict=True)
    )
    buckets = np.array(
        [int(hashlib.md5(key.encode()).hexdigest()[:8], 16) % 100 for key in split_keys]
    )
    return rows.assign(is_test=buckets < 20, fold=buckets // 20)


def load_labelled_prices(data_dir) -> pd.DataFrame:
    return add_split_columns(table(data_dir, DAILY_LABELLED))


def build_design_matrix(
    rows: pd.DataFrame, train_df: pd.DataFrame, features=FEATURES
) -> np.ndarray:
    values, train_values = (
        df[list(features)].to_numpy(float) for df in (rows, train_df)
    )
    scale = np.where(np.ptp(train_values, axis=0) > 0, train_values.std(axis=0), np.inf)
    return np.column_stack(
        [np.ones(len(rows)), (values - train_values.mean(axis=0)) / scale]
    )


def predict_least_squares(
    train_df: pd.DataFrame, rows: pd.DataFrame, features=FEATURES
) -> np.ndarray:
    """Fit ordinary least squares on `train_df` and return predictions for `rows`."""
    coefficients = np.linalg.lstsq(
        build_design_matrix(train_df, train_df, features),
        train_df["target"].to_numpy(),
        rcond=1e-9,
    )[0]
    return build_design_matrix(rows, train_df, features) @ coefficients


def compute_min_mae(train_df: pd.DataFrame) -> float:
    """Compute the minimum MAE of a linear fit using iteratively reweighted least squares (IRLS)."""
    design_matrix = build_design_matrix(train_df, train_df)
    target = train_df["target"].to_numpy()
    abs_errors = np.ones(len(train_df))
    for _ in range(2000):
        sqrt_weights = np.maximum(abs_errors, 1e-9) ** -0.5
        abs_errors = np.abs(
            target
            - design_matrix
            @ np.linalg.lstsq(
                design_matrix * sqrt_weights[:, None], target * sqrt_weights
            )[0]
        )
    return abs_errors.mean()


def mae(rows: pd.DataFrame, predictions) -> float:
    return float(np.abs(rows["target"] - predictions).mean())


def rmse(rows: pd.DataFrame, predictions) -> float:
    return float(np.sqrt(np.square(rows["target"] - predictions).mean()))


def r2(rows: pd.DataFrame, predictions) -> float:
    return float(1 - rmse(rows, predictions) ** 2 / rows["target"].var(ddof=0))
