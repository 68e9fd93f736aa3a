"""Operators that turn a raw text corpus into training data for a language model.

Operators read only the columns they reference, so inputs may have arbitrary extra columns. Those
that accept `carry` pass the listed columns through to the output. If names collide, the result
column replaces the passthrough column.

Nothing else in the library depends on this package.
"""
