"""Training data preparation for language models.

Operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns. Unless documented otherwise, null
text is treated as an empty string, text is never truncated, empty input produces empty output, and extra columns are
passed through unless overwritten by an output column of the same name.

The rest of the library does not depend on this package.
"""
