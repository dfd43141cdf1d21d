"""Rating analytics and prediction on Spark: feeds, features, bias models, ALS.

Functions that run Python on executors (archive reading, top-k scoring,
per-pair stream state) are pickled by value, so executors need no install
of this package to run them.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
