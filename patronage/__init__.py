"""Customer value analytics on Spark: features, value models, segments and experiments."""

import sys

from pyspark import cloudpickle

from patronage.settings import Boosting, Offer, SearchGrid, Selection, Settings

__all__ = ["Boosting", "Offer", "SearchGrid", "Selection", "Settings"]

# Pickle by value so that the NumPy helpers are serialized with each task and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
