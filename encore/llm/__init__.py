"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general DataFrame interface. Nothing else in the
library imports this subpackage.
"""
