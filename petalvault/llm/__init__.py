"""Text corpus preprocessing for language model training.

Operators take a documents DataFrame with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, null text is treated as empty, text is never truncated, other columns are
ignored regardless of name, each input row produces one output row, and empty input produces empty
output.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
