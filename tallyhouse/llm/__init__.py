"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. All operators share these conventions:

- Column names are passed as parameters. Other input columns pass through unchanged, unless their name collides
  with a column that the operator adds, in which case they are overwritten.
- Ids may be duplicated or null. Rows with the same id and text are treated as one document and get the same
  result. Null ids sort last.
- Empty input produces an empty DataFrame with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
