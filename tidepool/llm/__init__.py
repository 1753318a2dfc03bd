"""Operators that prepare text collections for training language models.

Each module holds one operator with its own interface; :mod:`tidepool.llm.queries`
applies the operators to a folder of tables.
"""
