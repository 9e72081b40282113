"""Text preparation for language-model training: filtering, deduplication, audits, search, packing.

Text operators take a DataFrame with ``doc_id`` and ``text``, and follow these conventions:

- A null text is treated as empty, and texts are never truncated.
- A null ``doc_id`` is kept, and sorts last.
- Rows with the same ``doc_id`` but different texts are different documents.
- Empty input produces empty output.
- Other columns never affect the result. Columns added by an operator replace any input columns
  with the same names.
"""

import sys

from pyspark import cloudpickle

# Pickle the batch functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
