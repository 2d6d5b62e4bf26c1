"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function from DataFrame to DataFrame and
one job that applies it to a folder of tables.
"""
