"""Operators that prepare a text corpus for training language models.

All operators follow these conventions:

- Null text is treated as empty, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- An added column overwrites any input column of the same name. No other column names are reserved.
- Intermediate tables are written to the shared directory of :mod:`ridelens.workspace` to tolerate executor loss.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
