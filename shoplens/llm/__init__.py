"""Operators that prepare a text corpus for training language models.

Nothing outside this subpackage imports it. Each module holds one operator
with its own general interface, plus the job that applies it to a whole table
of a dataset folder.
"""
