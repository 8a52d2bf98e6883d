"""Prepare web pages and documents as training data for language models.

Operators take and return DataFrames; ``queries`` applies each to the tables in a directory. Unless an
operator documents otherwise, edge cases are handled as follows:

* NULL text is treated as an empty string, and long texts are never truncated.
* Every row is a document and gets its own result, including duplicates and rows with a NULL id.
* An empty table produces an empty result with the usual schema.
* An operator reads only the columns it documents, so other columns cannot cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
