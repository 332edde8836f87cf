"""Building blocks for preparing language-model training data at corpus scale.

Each module holds one operator with its parameters and defaults; ``queries`` applies
them to stored tables. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions travel to Spark's Python workers whole, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
