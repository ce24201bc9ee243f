"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operator with its own interface; :mod:`pricelake.llm.queries` applies them to
the tables ``documents``, ``labels``, ``embeddings`` and ``pages``.
"""
