"""Operators for preparing language-model training text: filtering, de-duplication,
scoring, tokenising and packing of document tables.

Each module holds one operator with its own interface; :mod:`graphloom.llm.jobs` applies
them to the tables of a data folder.
"""
