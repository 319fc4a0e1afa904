"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface; ``queries`` applies
them to the corpus tables of a folder. Nothing outside this package imports it.
"""
