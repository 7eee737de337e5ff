"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns DataFrames. Rows are told apart by
their id together with a hash of their text, compared null-safely, so a null id
or a repeated row never crashes a job or multiplies rows.
"""
