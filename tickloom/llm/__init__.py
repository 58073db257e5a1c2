"""Operators that turn crawled pages and documents into training data for language models.

A *document* is a row with an integer ``doc_id`` and a string ``text``. Unless documented otherwise,
all operators follow these rules:

- Each input row produces one output row, so duplicates are kept and empty input gives empty output.
- Null text is treated as empty. A null or duplicate ``doc_id`` is passed through unchanged;
  a non-integer one raises an error.
- Texts are never truncated. A task holds a few megabytes of text at a time, or one longer text. To
  ensure this, the operators lower the session's Arrow batch size unless it was set explicitly.
- Results are appended as columns. An input column of the same name is replaced, and all other
  columns pass through unchanged, regardless of their names.
"""
