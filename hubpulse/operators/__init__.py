"""Generic DataFrame operators, independent of the event domain.

Each takes DataFrames and column names and returns a lazy DataFrame.
"""
