"""Operators that prepare a text corpus for training language models.

All operators take documents matching `tables.DOCUMENTS_SCHEMA` and follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- A null language or source is treated as a regular value.
- Rows with a null id cannot be referenced and are ignored.
- Operators select only the columns they need, so extra input columns never cause name collisions.
- Empty input produces empty output.
"""
