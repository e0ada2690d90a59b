"""Operators that prepare text, pages and vectors for model training.

Every operator takes DataFrames and returns a DataFrame; ``queries`` holds the
jobs that apply them to the tables of a folder.  Nothing else in the package
imports this subpackage.
"""
