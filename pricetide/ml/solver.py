"""Solvers for the small linear systems built from moments aggregated in Spark.

Every function accepts single or batched inputs, so a task can solve a whole batch of tickers at once.
"""

import sys

import numpy as np
from pyspark import cloudpickle

# Correlation matrix eigenvalues below this fraction of the largest are treated as linear dependence plus noise.
_RANK_CUTOFF = 1e-13


def build_symmetric_matrix(upper_triangle: np.ndarray, size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle in row-major order."""
    rows, columns = np.triu_indices(size)
    matrix = np.empty((*upper_triangle.shape[:-1], size, size))
    matrix[..., rows, columns] = matrix[..., columns, rows] = upper_triangle
    return matrix


def solve_symmetric(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a positive semi-definite system after scaling it to a unit diagonal."""
    scale = np.sqrt(np.diagonal(matrix, axis1=-2, axis2=-1).clip(min=0))
    inverse_scale = np.divide(1.0, scale, out=np.zeros_like(scale), where=scale > 0)
    scaled = np.nan_to_num(
        matrix * inverse_scale[..., :, None] * inverse_scale[..., None, :]
    )
    pseudo_inverse = np.linalg.pinv(scaled, rcond=_RANK_CUTOFF, hermitian=True)
    return (
        np.einsum("...ij,...j->...i", pseudo_inverse, rhs * inverse_scale)
        * inverse_scale
    )


def solve_least_squares(
    means: np.ndarray, covariances: np.ndarray, is_nonconstant: np.ndarray
) -> np.ndarray:
    """Regress the last column on the others and return the intercept followed by the weights.

    Constant features get zero weight, and weight is shared among linearly dependent features.
    """
    covariances = (
        covariances * is_nonconstant[..., :, None] * is_nonconstant[..., None, :]
    )
    weights = solve_symmetric(covariances[..., :-1, :-1], covariances[..., :-1, -1])
    intercept = means[..., -1] - (weights * means[..., :-1]).sum(axis=-1)
    return np.concatenate([intercept[..., None], weights], axis=-1)


# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
