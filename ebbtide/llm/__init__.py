"""Corpus operators for building language-model training data.

Each module holds one operator with a general interface, and the thin query
that applies it to the ``documents`` or ``embeddings`` table of a folder.
"""
