"""Text corpus preprocessing for language model training.

Documents have an integer ``doc_id`` and a ``text`` column. Web pages have ``page_id``, ``url`` and
``html`` columns. A *word* is a maximal run of characters other than ASCII whitespace. Null text is
treated as an empty string, and an empty input produces an empty result.

Row-wise operators preserve all rows and columns, overwriting any column that has the same name as
an output column. Cross-row operators deduplicate their input by id, as described in
:func:`wakeline.llm.tables.deduplicate_by_id`, and ignore columns that they do not need.
"""
