"""Operators that prepare a text corpus for language model training. The rest of hitloom does not depend on them.

A corpus is a DataFrame with `doc_id` and `text` columns. Unless an operator documents otherwise:

- Words are delimited by ASCII whitespace.
- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text is never truncated.
- Extra columns never affect the result. An input column with the same name as an output column is overwritten.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
