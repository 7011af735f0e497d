"""Prepare text for training language models: filter, deduplicate, mix, score, search, format and tokenize it.

Operators take and return DataFrames; ``queries`` applies each to the tables in a data folder.
Nothing else in the library depends on this package.

A documents table has ``doc_id`` and ``text`` columns. Operators that classify or score documents
select only the columns they need, which avoids name collisions with other columns. They return one
narrow row per input row, with the ``doc_id`` and a ``text_hash`` that distinguishes rows with null or
duplicate IDs. ``documents.drop_rejected`` uses these results to filter the original rows.
"""
