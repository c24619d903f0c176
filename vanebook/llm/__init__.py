"""Operators that prepare a text corpus for training language models.

They take a DataFrame with a ``text`` column, and a 64-bit ``doc_id`` where order or identity matters. Other columns
pass through, except that a result column replaces an input column of the same name. Nothing else in the library
depends on this subpackage.
"""
