"""Operators that turn a text corpus into training data for language models.

Every operator takes a DataFrame with `doc_id` and `text`, and handles edge cases the same way:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Texts are never truncated, regardless of length.
- IDs may be null or duplicated. Unless documented otherwise, each input row yields one output row.
- Other columns are ignored or passed through unchanged, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""
