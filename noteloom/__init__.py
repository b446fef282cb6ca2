"""Spark jobs that turn Markdown notes into tables, a link graph and searchable passages."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value, so executors need its dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
