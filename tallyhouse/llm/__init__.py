"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Null and duplicate ids are valid. Per-document results have one row per input row.
- Other columns are ignored regardless of name, and filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
