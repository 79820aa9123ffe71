"""Operators for building language-model training corpora.

Each module holds one operator as functions over DataFrames, and a ``run_*`` job that
reads its tables below a folder and returns the operator's full result.
"""
