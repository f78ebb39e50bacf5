"""Text preprocessing for LLM training: extraction, filtering, deduplication and mixing.

Nothing else in the library imports this package. Some operators run NumPy inside Spark tasks.
That code is pickled by value, so executors need its dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
