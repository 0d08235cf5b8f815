"""ecotable: distributed machine-learning data work on Spark.

Spatial, environmental, tabular, image and text jobs expressed as DataFrame
plans: cleaning and deduplicating exports, feature engineering, resampling,
validation folds, model fitting through MLlib, evaluation, interpretation,
clustering, raster and polygon work, and text features.

Sub-packages:

* ``sources``   - schema-checked table readers and the output-folder helper.
* ``functions`` - Column-level helpers (hash draws, text cleaning, array math,
  image decoding kernels).
* ``operators`` - reusable DataFrame operators (ranks, splits, sampling,
  statistics, series windows, scalers, imputers, neighbours, metrics, models,
  interpretation, clustering, spatial and raster work, images, text).
* ``plans``     - the jobs over the project tables, one module per domain.
* ``streaming`` - Structured Streaming maintenance of the hourly station table.

Functions defined here are sent to the executors by value, so the package
needs to be installed only where the jobs are started.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
