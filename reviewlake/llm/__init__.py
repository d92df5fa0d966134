"""Text corpus preprocessing for language model training.

Text operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, they all follow these rules:

- Null text is treated as an empty string, and text is never truncated.
- ``doc_id`` is passed through. It may be null or duplicated; each row is evaluated on its own text.
- Other columns are ignored, regardless of their names. Operators that filter or edit documents
  return them unchanged.
- Empty input produces an empty result with the usual schema.
"""
