"""Operators for preparing text, web pages, chats and embeddings as training data."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so the
# package has to be installed on the driver only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
