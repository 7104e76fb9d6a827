"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization.

The operators take a DataFrame with ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as empty. Text is never truncated.
- ``doc_id`` may be null or duplicated. Annotation operators return one row per input row; rows
  with the same id and text get the same result and count as duplicates of each other.
- Other columns pass through unchanged, except that an operator's documented output columns replace
  input columns of the same name.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor only
  requires rerunning its in-flight tasks.

Nothing else in docshelf depends on this package.
"""
