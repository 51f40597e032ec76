"""Prepare text corpora for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns and return a
DataFrame. Unless an operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Each input row produces one output row, so duplicate rows and null ids are preserved.
- Other columns are passed through, but an output column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
