"""Text corpus preprocessing for language-model training.

Documents have an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- Null text is treated as empty, and texts are never truncated.
- Reports have one row per input row, including null ids and duplicate rows.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored by reports and passed through by filters, regardless of their names.
"""
