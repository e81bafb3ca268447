"""Text corpus preparation for language model training: extraction, filtering, deduplication and mixing.

Operators are DataFrame transformations; ``jobs`` applies each one to a directory of tables. Documents have
``doc_id`` and ``text`` columns. Null text is treated as empty, empty input produces empty output, and extra
columns are ignored or passed through unchanged, regardless of their names.

Row-level operators (extraction, line removal, decontamination, PII, quality) produce a result for every row,
even if its id is null or duplicated. Operators keyed on document id (the other deduplication operators and
mixing) drop rows with a null id and deterministically keep one row per id.
"""
