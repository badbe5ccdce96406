"""Operators that turn a document corpus into language-model training data.

Text columns may hold nulls, which count as empty texts unless an operator's
docstring says otherwise. Operators select the columns they need by name, so
further columns, whatever their names, do no harm.
"""
