"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with an integer ``doc_id`` and a string ``text`` column and follows these conventions:

- Other columns are ignored, regardless of their names.
- A document is identified by its (``doc_id``, ``text``) pair. Ids may be null and need not be unique.
- Empty input yields an empty result with the usual schema.
- Texts are never truncated. Operators that run in Python process long texts in chunks.

Each operator's docstring describes how it handles null and empty texts, ties and duplicate rows.
"""
