"""Text corpus preparation for language model training: filtering, deduplication, mixing and output.

Operators take a DataFrame of documents with a bigint ``doc_id`` and a ``text`` column. Unless documented otherwise:

* null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD;
* each input row produces one output row, including duplicate rows and rows with null or duplicate IDs;
* empty input produces an empty result with the usual schema;
* extra columns are ignored, regardless of name. They are omitted from results, except that document
  filters pass them through unchanged;
* text is processed in full, without truncation. Task memory scales with the longest text, not the partition size.

Nothing else in the library depends on this package.
"""
