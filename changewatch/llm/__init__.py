"""Training-data operators: each module holds one operator over a corpus and the query that applies it.

The operators take DataFrames and return DataFrames. They name the columns they read, so any other
column of the input, whatever its name, is ignored unless a docstring says otherwise.
"""
