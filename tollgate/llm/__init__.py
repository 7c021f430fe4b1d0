"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; ``tollgate.llm.jobs`` applies
them to the tables ``documents``, ``embeddings``, ``pages``, ``benchmark`` and
``labels`` with production settings.
"""
