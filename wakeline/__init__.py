"""Fleet-wide analytics on AIS ship position reports, built on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the Arrow functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
