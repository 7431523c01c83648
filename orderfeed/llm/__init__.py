"""Operators that prepare a text corpus for training language models.

Every operator takes and returns DataFrames of whole tables; ``queries`` applies
each to the corpus tables of one folder.
"""
