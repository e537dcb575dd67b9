"""Operators that turn raw documents, web pages and chats into training data for language models.

Nothing else in the library depends on this package. Unless stated otherwise, an operator reads only
its documented columns, so other input columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
