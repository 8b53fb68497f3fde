"""Operators that turn a table of documents into training data for language models.

Each operator takes a DataFrame with the columns `doc_id` and `text`, and documents any other column it reads. The
following edge cases are handled the same way everywhere; see each docstring for operator-specific ones:

- Rows with a null `doc_id` are dropped, since they cannot be identified in the output.
- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Text is never truncated. A task needs a few dozen times the size of a text in memory.
- Extra columns are ignored, even if they share a name with an output column.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
