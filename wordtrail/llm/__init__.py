"""Operators that prepare a text corpus for training a language model.

A *document* is a row with a BIGINT ``doc_id`` and a ``text``. A *word* is a run of characters other
than the space and U+0009 to U+000D. Unless its docstring says otherwise, every operator

- processes texts of any length without truncation, and treats null text as an empty string;
- returns one row per input row, including duplicates, and no rows for empty input;
- passes other columns through, overwriting any that share a name with its output columns.
"""
