"""Preparing text corpora for model training: search, filters, deduplication, tokens.

Each module holds one operator with a general interface over DataFrames, and
the ready-made job ``(spark, folder) -> DataFrame`` that applies it to the
tables of a folder.
"""
