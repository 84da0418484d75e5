"""Text corpus preparation for language-model training: filtering, deduplication and encoding.

Document operators read the ``doc_id`` and ``text`` columns and ignore all others, regardless of
name. Null text is treated as empty, rows with a null id are skipped, and empty input produces an
empty result. Each operator documents how it handles ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
