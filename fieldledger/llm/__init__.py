"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. The following rules apply to
every operator, in addition to those in its own docstring:

- Every row is a document. Ids may be null or duplicated, and each duplicate row counts as a separate document.
- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- An empty corpus produces an empty result with the usual schema.
- Extra columns are passed through unchanged, unless a result column of the same name overwrites them.

Nothing else in the library imports this package.
"""
