"""Prepare a text corpus for language model training: filter, deduplicate, mix and tokenize.

Unless documented otherwise, all operators follow these conventions:

* A *word* is a sequence of characters other than ASCII whitespace.
* An operator returns its input rows and columns with its output columns added. An input column
  with the same name as an output column is replaced; no other names are reserved.
* Null text is treated as empty. Ids may be null or duplicated. Rows with the same id and text
  are treated as one document and all receive the same result.
* Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
