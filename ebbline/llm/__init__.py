"""Preparation of text corpora for training language models.

Operators take a DataFrame of documents with `doc_id` and `text` columns, and follow these conventions:

- Null text is treated as an empty string, and input text is never truncated.
- `doc_id` may be null or duplicated. Each input row produces its own output row.
- Other columns may have any name. Operators that return documents pass them through unchanged; the rest ignore them.
- Empty input produces an empty result with the usual schema.
"""
