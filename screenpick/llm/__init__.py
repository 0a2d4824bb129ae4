"""Text preprocessing for language model training: deduplication, filtering, scoring, chat templates and packing.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Null text is treated as empty.
Extra columns are ignored regardless of their names, and operators that filter documents preserve them.
Nothing else in the library depends on this package.
"""
