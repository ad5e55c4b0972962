"""Operators that turn raw documents into training data for language models.

Every operator takes a DataFrame with a string column ``text`` and, where documents reference each
other, an integer column ``doc_id``. Other columns are not read unless documented. An operator
that adds columns overwrites input columns of the same name and preserves all others.

Words, shingles, lines and rows are compared by 64-bit hashes.
"""
