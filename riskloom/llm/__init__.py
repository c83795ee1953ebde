"""Operators that prepare text and embeddings for language-model training, as Spark jobs.

Each module holds one operator with a general interface; ``jobs`` applies them to
the tables ``documents``, ``embeddings`` and ``labels`` with production parameters.
Nothing outside this package imports it.
"""
