"""Operators for preparing large language-model training corpora.

Each module holds one operator with a general interface over DataFrames, and
``queries.py`` applies the operators to a folder of corpus tables.  Work is
partitioned and shuffled by Spark; numpy only computes inside tasks on
bounded blocks of rows.
"""
