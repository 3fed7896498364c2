"""Operators that prepare text and embeddings for language-model training.

Each module holds one operator that takes DataFrames and parameters;
``jobs`` applies them to the tables of a data folder.
"""
