"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames.  ``words`` and
``links`` hold what several of them share; ``queries`` applies each one
to a folder of stored tables.
"""
