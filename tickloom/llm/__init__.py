"""Operators that turn a text corpus into training data for language models.

All operators read ``doc_id`` (an integer) and ``text``; some also read ``source`` and ``lang``. Other columns are
ignored or passed through unchanged, regardless of name. Each row is a separate document, even if its ID is null
or duplicated. Null text is treated as an empty string, and empty input produces an empty result.
"""
