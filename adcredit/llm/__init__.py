"""Operators that prepare text for training language models.

Each module holds one operator on a table of documents (or chat turns), together with
a report function of ``(spark, folder)`` that applies it to the whole table.
"""
