"""Preparation of text corpora for language-model training.

Each module holds one operator, a function from DataFrames to a DataFrame;
``queries`` applies them to the tables of a folder.
"""
