"""Operators that prepare text for language-model training.

Each module holds one operator (a DataFrame goes in, a DataFrame comes out); ``words`` and
``components`` are shared helpers and ``queries`` applies the operators to a data folder.
"""
