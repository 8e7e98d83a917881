"""Operators that prepare a text corpus for training language models.

Documents have an integer `doc_id` and a `text`. Unless an operator documents otherwise:

- null text is treated as empty, and texts are never truncated;
- each input row is evaluated on its own content, even if its id is null or duplicated;
- empty input produces an empty result with the usual schema;
- extra columns never affect the result, and output columns overwrite same-named input columns.
"""
