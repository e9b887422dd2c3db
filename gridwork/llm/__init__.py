"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes a DataFrame and returns one; ``jobs``
applies them to the tables of a folder.
"""
