"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies them to the
``documents``, ``pages`` and ``benchmark`` tables of a lake.
"""
