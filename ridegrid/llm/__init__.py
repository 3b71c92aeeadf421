"""Text preprocessing for LLM training: filtering, deduplication, and token and archive files.

No other part of the library imports this package. Its operators follow these conventions:

- Ids (``doc_id``, ``page_id``, ``conv_id``) are integers. Rows with a null id are dropped.
- Null text is treated as an empty string.
- Operators read only the columns they specify, so extra columns can have any name.
- Empty input produces an empty result with the usual schema.
- Token ids are encoded as ``binary``: little-endian unsigned 32-bit integers.
"""
