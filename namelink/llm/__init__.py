"""Text corpus preparation for LLM training: filtering, deduplication, redaction, counting and mixing.

Every operator takes a DataFrame of documents with a `text` column and, if it compares documents, a `doc_id` column.
Unless its docstring says otherwise:

- it returns one row per input row, including duplicates, and no rows for an empty input;
- it preserves all input columns, but overwrites any that share a name with an output column;
- null text is treated as an empty string, and text is never truncated;
- ids may be null or duplicated, because a document is identified by its id and text together.

Each text is passed to Python whole. SimHash, fingerprinting, token counting and grading then process it in bounded
chunks, using at most a few times its size in memory. The operators for web archives, vectors and conversations
document their own inputs and outputs.
"""
