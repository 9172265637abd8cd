"""Preparation of text corpora for language-model training.

Every module holds one operator that takes and returns DataFrames, and the
job that applies it to a whole table.  Python runs inside tasks only, on
Arrow batches of bounded size; Spark partitions, shuffles and joins the data.
"""
