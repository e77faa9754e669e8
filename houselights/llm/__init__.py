"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and file formats.

Unless an operator documents otherwise, a document is a row with an integer ``doc_id`` and a ``text``, and:

- null text is treated as an empty string;
- each text is processed by a single task, which needs about 30 times the text's size in memory; offsets within a task
  are 32-bit, which limits a single text to about 500 MB;
- each row is a separate document, even if the row or its id is a duplicate;
- "earlier" means ordered by ascending ``doc_id``, with nulls last and ties broken by text;
- other columns are ignored or passed through, and an output column overwrites an input column of the same name;
- empty input produces an empty result with the usual schema.
"""
