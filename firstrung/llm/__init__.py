"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import firstrung

# Serialize the library's code with task closures so executors do not need it installed.
cloudpickle.register_pickle_by_value(firstrung)
