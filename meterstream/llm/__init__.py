"""Preparing text for language-model training: filtering, removing copies, searching, encoding, packing and sharding."""

from pyspark import cloudpickle

import meterstream

# Executors may lack the package, so its functions travel to them by value.
cloudpickle.register_pickle_by_value(meterstream)
