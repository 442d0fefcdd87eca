"""Operators that prepare documents for training language models.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies each
of them to a folder of input tables.  Nothing outside this package imports it.
"""
