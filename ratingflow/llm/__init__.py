"""Operators that turn a text corpus into training data for language models. See README.md in this folder."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the third-party packages, not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
