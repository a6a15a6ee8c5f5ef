"""Product-review analytics on Spark: from raw JSONL to curated tables and risk signals."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the Python helpers that run inside tasks are serialized with the task and
# the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
