"""Operators that turn a text corpus into training data for language models.

All operators take documents with an integer `doc_id` and a `text` column, and follow these rules:

- Null text is treated as an empty string. Texts are never truncated; a task needs roughly 50 times
  the size of the longest text in memory.
- Empty input produces an empty result with the usual schema.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- Per-document operators give null ids and duplicate rows no special treatment.
  Operators that compare documents describe how they handle these cases.
"""
