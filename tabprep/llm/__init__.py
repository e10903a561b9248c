"""Operators that turn a corpus of documents into language-model training data.

Each module holds one operator on DataFrames and one job of ``(spark, tables_dir)`` that
applies it to the ``documents`` table.
"""
