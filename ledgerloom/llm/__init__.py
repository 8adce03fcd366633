"""Operators that prepare text corpora for training language models. See README.md in this directory.

Operators read only their documented columns, usually an integer `doc_id` and a `text`, and ignore all others
regardless of name. Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD. Empty input
produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
