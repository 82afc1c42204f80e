"""Operators that turn raw text and web pages into training data for language models.

Nothing else in the library imports this package. See `README.md` in this directory for documentation.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
