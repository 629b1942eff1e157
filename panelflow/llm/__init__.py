"""Preparation of text corpora for language-model training, over tables of any size.

Each module holds one operator: a function from DataFrames to a DataFrame that takes the names of
the columns it reads, so extra columns never clash.  ``jobs`` applies each to the whole table of a
folder of Parquet tables.
"""
