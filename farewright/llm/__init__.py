"""Operators that turn a raw text corpus into training data for language models.

They cover filtering (``quality``, ``toxicity``, ``language_id``, ``secret_scan``), deduplication
and nearest-neighbour search (``simhash``, ``embedding_dedup``, ``top_k``) and dataset assembly
(``mixing``, ``packing``, ``records``). ``queries`` applies each to the tables in a data directory.

Documents have an integer ``doc_id`` and a ``text`` column. All operators follow these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Documents are processed whole. A task needs enough memory for a few megabytes of text or for the
  largest single document, whichever is greater.
- Empty input produces an empty result with the usual schema.
- An operator that adds columns overwrites input columns with the same names and preserves all
  other columns, regardless of their names.
"""
