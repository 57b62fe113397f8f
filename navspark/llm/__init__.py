"""Preparation of text corpora for training language models.

Every operator takes and returns Spark DataFrames.  Work on whole texts runs
in Arrow batches inside tasks; joins, grouping, sorting and statistics over
the corpus are Spark's.
"""
