"""Operators that turn a web crawl into training data for language models.

Nothing else in the library depends on this package. Its operators share these conventions:

- Documents have an integer ``doc_id`` and a ``text`` column. Null text is treated as empty, and
  long text is never truncated.
- Operators that add columns preserve all rows, including duplicates, and all other columns. An
  input column with the same name as an output column is overwritten; no other names can collide.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written to ``spark.checkpoint.dir`` so that jobs survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so this package does not have to be installed on executors.
# Code that runs in tasks must therefore not depend on the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
