"""Preparation of text corpora and conversations for language-model training.

Each module holds one operator.  The general function takes DataFrames and
returns real results (texts, spans, files); the function ending in ``_at``
reads a data folder, applies the operator to the whole table and returns a
compact report.  Nothing else in the library imports this subpackage.
"""
