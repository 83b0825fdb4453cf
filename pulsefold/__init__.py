"""Component-health analytics on Spark: decode keyed status reports, fold each
component's children into a rolled-up health, per window, over all time, or as
periodic snapshots, in batch and in Structured Streaming."""

import sys

from pyspark import cloudpickle

# Ship this package's functions and classes to executors inside the pickled
# tasks, so Python workers need no separate install of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
