"""Prepare text corpora for language model training: filter, deduplicate, mix and tokenize.

The operators read `doc_id` and `text` (and `source`, where documented) and ignore all other
columns, regardless of their names. Null text is treated as an empty string.
"""
