"""Corpus preprocessing for language model training: cleaning, deduplication and tokenization.

Document operators read the `doc_id` (integer) and `text` columns and ignore all others. Nothing
else in the library depends on this package.
"""
