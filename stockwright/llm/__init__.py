"""Prepare a text corpus for training a language model: filter, deduplicate, pack and shard it.

A document DataFrame has an integer ``doc_id`` column and a ``text`` column. Other columns pass
through unchanged, unless an operator overwrites them with an output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
