"""eventide: keyed event streams and changelog tables as Spark DataFrame jobs.

Every operator is a ``DataFrame -> DataFrame`` function that works on batch
DataFrames and, where Structured Streaming allows it, on streaming ones.
Topics are stored as envelope tables (``log_offset``, ``log_partition``,
``log_time``, ``msg_key``, ``msg_value``); see :mod:`eventide.sources.topics`.
"""

import sys

from pyspark import cloudpickle

# Python callbacks of this package travel to the workers by value, so tasks
# do not need the package installed next to them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
