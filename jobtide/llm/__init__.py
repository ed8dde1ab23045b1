"""Build training data from a web crawl: extraction, filtering, deduplication, scrubbing, mixing and sharding.

Document rows have ``doc_id`` and ``text`` columns; page rows have ``page_id``, ``url`` and ``html``.
All operators follow the same contract:

- Null text is treated as an empty string, and text is always processed in full.
- IDs may be null or duplicated. Every row is processed, and per-document results have one row per input row.
- Other columns are ignored unless explicitly specified, regardless of their names. Filters return them unchanged.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
