"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, operators handle edge cases as follows:

- Null text is treated as empty, and long texts are never truncated.
- Invalid UTF-8 bytes are decoded as the replacement character, U+FFFD.
- Each input row produces one output row, including duplicates and rows with a null `doc_id`.
- Extra columns pass through, and an output column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""
