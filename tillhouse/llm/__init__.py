"""Text corpus preparation for language model training: filtering, deduplication and packing.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator says otherwise:

- Null text is treated as empty, and null ids sort last.
- Ids need not be unique. Rows with the same id are distinguished by their text.
- Other columns are never read. Columns added by an operator replace input columns of the same
  name, and all others pass through.
- Texts are never truncated, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
