"""Corpus preparation for language models: text, page, vector and dialogue operators.

Each module holds one operator. Its functions take and return DataFrames and
work on whole tables; the function that ends the module reads a folder of
tables and returns the operator's result for it. Nothing else in the package
imports this subpackage.
"""
