"""Prepare a text corpus for training language models: filter, deduplicate, mix and encode it.

The operators take a DataFrame with ``doc_id`` and ``text``, and handle edge cases consistently:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- A null ``doc_id``, language or source is treated as a regular value and sorts last.
- A document is identified by its ``doc_id`` and text. Rows that share only the ID are different
  documents. Rows that share both get the same result, with one output row per input row.
- An empty input produces an empty result with the usual schema.
- Extra columns are never read, so their names cannot collide. Filters pass them through unchanged.

Words and shingles are compared by 64-bit hashes; lines, shingle sets and blobs use wider hashes.
"""
