"""Text preprocessing for language model training: cleaning, deduplication, packing and sharding.

Documents are DataFrames with an integer ``doc_id``, a ``text`` and any other columns. Unless an
operator documents otherwise:

- null text is treated as empty, a null id is a valid id, and empty input produces empty output;
- rows are identified by id and text, so two different texts with the same id are two documents;
- an output column replaces an input column of the same name, and no other name is reserved.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
