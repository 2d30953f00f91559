"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface and, below it, the
job that applies it to a folder of tables.  Nothing else in the package imports
this subpackage.
"""
