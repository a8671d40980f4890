"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over a DataFrame and, where it has one, the
ready-made query over a folder of tables.  Nothing else in the package imports
this subpackage.
"""
