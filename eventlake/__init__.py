"""eventlake: a Spark-native pipeline for severe-weather event archives.

The few operators that run Python on the executors (reading CSV headers,
downloading files) are shipped with their tasks: the package is registered
for by-value pickling, so executors need not have it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
