"""Prepare a text corpus for language model training: scoring, filtering, deduplication, encoding and packing.

The operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless documented otherwise:

- null text is treated as an empty string, and text of any length is processed without truncation;
- every input row produces an output row, including duplicate rows and rows with a null or duplicate `doc_id`;
- documents are ordered by `doc_id`, nulls last, with ties broken by a hash of the text;
- extra columns may have any name: reports omit them, and filters pass them through unchanged;
- an empty input produces an empty result.
"""
