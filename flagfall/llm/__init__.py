"""Text preprocessing for language model training: cleaning, deduplication, scanning, mixing and encoding.

All document operators follow these conventions, and each documents any additional behaviour.

- The input has an integer ``doc_id`` column and a ``text`` column. Null text is treated as an empty string.
- IDs may be null or duplicated. Rows with the same ID and text are one document and get the same result.
- Other columns pass through regardless of name. An output column replaces an input column of the same name.
- Empty input produces an empty result with the normal output schema.
"""
