"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames;
``queries`` applies them to whole tables with production parameters.
Nothing else in the package imports this one.
"""
