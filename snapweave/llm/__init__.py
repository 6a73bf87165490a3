"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless an operator
documents otherwise:

- Null text is treated as empty. Text is never truncated, regardless of length.
- A document's key is its id and text combined. Duplicate input rows produce duplicate output rows.
  A null id is a valid id that sorts last.
- Other columns pass through regardless of name, and are overwritten only by an output column of
  the same name.
- Empty input produces empty output with the usual schema.

Operators that need corpus-wide statistics run Spark jobs eagerly and materialize the results in
scratch tables under ``spark.checkpoint.dir``. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
