"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames and the job that applies it to the
corpus tables.  Nothing outside this package imports it.
"""
