"""Operators that prepare a document corpus as training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless its
docstring says otherwise, null text is treated as empty, extra columns are ignored regardless of
name, and empty input produces an empty result. Texts are always processed in full. ``queries``
applies each operator to a folder of tables.
"""
