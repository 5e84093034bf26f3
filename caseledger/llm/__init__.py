"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame and the names of its input columns. Columns added by an operator overwrite
existing columns of the same name; all other columns pass through unchanged.
"""
