"""Operators that prepare text for training language models.

Each module holds one operator; :mod:`quarry.llm.jobs` applies them to the tables of a data
folder. Nothing else in quarry imports this subpackage.
"""
