"""Text corpus preparation for language-model training: filtering, deduplication and packing.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` (or ``page_id``, ``url`` and
``html``). Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors don't need the library installed. Task code must import
# functions by name: ``module.function`` serialises the whole module and everything it imports.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
