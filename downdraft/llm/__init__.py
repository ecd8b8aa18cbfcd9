"""Operators that turn crawled pages and documents into training data for language models.

Document operators take a table with an integer ``doc_id`` and a ``text``, and share this contract:

- Each input row produces one output row. Empty input produces empty output with the same schema.
- Other columns pass through, unless an output column of the same name overwrites them.
- Documents are ordered by ``doc_id``, nulls last. Different texts with the same id are ordered by a
  hash of the text. Rows with the same id and text count as one document and all get its result.
- Texts are never truncated for processing. A task holds a few megabytes of text, or one longer text.
"""
