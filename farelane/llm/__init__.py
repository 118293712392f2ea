"""Prepare text corpora for language model training.

The operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Unless its
docstring says otherwise, every operator handles edge cases in the same way:

- It returns one row per input row. Duplicates are preserved, and empty input gives empty output.
- Null text is treated as an empty string. Text is never truncated, so task memory is proportional
  to a few megabytes of text or to the task's longest document, whichever is larger.
- A null `doc_id` is kept and sorts last. Rows with equal IDs are tied; none precedes another.
- Other columns pass through, including nulls. One with the name of an added column is overwritten.
"""
