"""Operators that prepare text, links and vectors for training language models.

Nothing outside this package imports it. Each module is one operator with a
general interface over DataFrames, and one thin function of (spark, folder)
that applies it to a whole table.
"""
