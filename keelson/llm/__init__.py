"""Operators that clean, filter and mix text corpora for training language models.

Every operator takes DataFrames and plain parameters and returns a DataFrame; ``queries``
applies each of them to a folder of landed tables.
"""
