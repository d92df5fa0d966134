"""PySpark jobs for supplier-quality analytics over product reviews."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few Python helpers used in tasks are serialized with them, and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
