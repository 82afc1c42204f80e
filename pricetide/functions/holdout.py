"""Deterministic train/test split based only on each row's ticker and date.

`DataFrame.randomSplit` reassigns rows whenever the partitioning changes. Hashing the key gives the same split on any
cluster, after any retry, and in any other engine that supports MD5.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetide.functions.labels import format_iso_date

# Default seed and percentage of rows held out for testing.
SEED = 42
TEST_PERCENT = 20


def split_bucket(seed: int = SEED) -> Column:
    """Return a bucket from 0 to 99: the first 8 hex digits of MD5('<seed>|<name>|<yyyy-MM-dd>'), modulo 100."""
    hash_key = F.concat(
        F.lit(f"{seed}|"), F.col("name"), F.lit("|"), format_iso_date(F.col("date"))
    )
    return F.conv(F.substring(F.md5(hash_key), 1, 8), 16, 10).cast("long") % 100


def is_test_row(test_percent: int = TEST_PERCENT, seed: int = SEED) -> Column:
    """Return true for rows in the test set."""
    return split_bucket(seed) < test_percent


def fold_number(num_folds: int = 5, seed: int = SEED) -> Column:
    """Return the zero-based cross-validation fold. With five folds, fold 0 is the default test set."""
    return F.floor(split_bucket(seed) * num_folds / 100).cast("int")


def is_validation_row(seed: int = SEED) -> Column:
    """Return true for the 20% validation set, used to tune hyperparameters without leaking test data."""
    return fold_number(seed=seed) == 1
