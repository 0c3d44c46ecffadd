"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions over DataFrames, and a
``*_job(spark, root)`` function that applies it to a stored table. Nothing
outside this subpackage imports it.
"""
