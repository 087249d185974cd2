"""Operators that turn a web crawl into training data for language models.

Conventions shared by all operators:

* Null text is treated as empty.
* An operator that returns its input rows preserves the existing columns, but overwrites any that has the same
  name as a column it adds.
* Identifiers may be duplicated or null. Rows are identified by the composite key of identifier and text.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
