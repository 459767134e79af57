"""Corpus operators for preparing language-model training data.

Each module holds one operator with a general interface and one query over a
folder of tables.  Nothing else in the library imports this subpackage.
"""
