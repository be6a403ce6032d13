"""Text preprocessing for language model training: filtering, deduplication, scoring and tokenization.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Other columns are ignored regardless of
name, and ``drop_...`` operators pass them through unchanged. Nothing else in the library imports this package.
"""
