"""Co-prescription networks on Spark: baskets, rules, communities and literature evidence."""

import sys

from pyspark import cloudpickle

# Pickle the few Python functions used in tasks by value, so executors don't need rxweave installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
