"""Operators that prepare text, vectors and web pages for training language models.

Each module holds one operator; :mod:`spokestar.llm.queries` applies them to
the tables of a folder.  Nothing outside this package imports it.
"""
