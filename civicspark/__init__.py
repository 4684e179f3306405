"""Spark jobs for university open data: typed loads, finance reports, a
knowledge graph with pattern queries, and text embeddings with search."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Ship this package's Python functions (archive and CSV readers, encoders)
# to workers by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
