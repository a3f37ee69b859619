"""Text preprocessing for language model training: extraction, filtering, deduplication, tokenization and sharding.

Operators take a DataFrame with ``doc_id`` and ``text`` columns (for web pages: ``page_id``, ``url`` and ``html``).
They read only the columns they need, so extra columns never collide with their own. Null text is treated as empty,
and invalid UTF-8 bytes are replaced with U+FFFD. Nothing else in the library depends on this package.
"""
