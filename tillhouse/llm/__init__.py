"""Operators that turn a corpus of documents into training data for language models.

All operators follow these conventions, and each documents its own additional edge cases:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- When an operator passes through its input columns, output columns overwrite input columns of the same name.
  No other column names are reserved.
"""
