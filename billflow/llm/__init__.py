"""Operators that prepare large text corpora for language-model training.

Each module holds one operator over DataFrames of documents; ``queries`` applies
the operators to a folder of tables. Nothing else in the library depends on this
subpackage.
"""
