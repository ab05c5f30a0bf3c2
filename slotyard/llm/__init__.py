"""Operators that turn raw text into training data for language models.

Each module holds one operator over plain DataFrames; ``queries`` applies them
to the ``documents`` and ``conversations`` tables of a data folder. Operators
read only the columns they name, so any further column of the input, whatever
its name, has no effect on them.
"""
