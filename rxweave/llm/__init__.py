"""Prepare language model training data from a text corpus.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless
documented otherwise, they handle edge cases as follows:

- Null text is treated as empty, and text is never truncated.
- Where order matters, documents are sorted by `doc_id` (nulls last), then by text hash.
- Rows with the same id and text are treated as one document and all receive the same result.
- Other columns pass through, but an output column replaces an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""
