"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame and returns one.  ``jobs`` applies them to
whole stored tables, one function of (spark, tables folder) per job.
"""
