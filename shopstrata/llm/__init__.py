"""Operators that turn web pages and raw documents into training data for language models.

Nothing else in the library imports this subpackage. Document operators read the columns ``doc_id``
and ``text``. Other columns pass through, unless an output column of the same name replaces them.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage's numpy code by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
