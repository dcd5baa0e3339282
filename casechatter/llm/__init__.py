"""Text corpus preparation for language model training: filtering, deduplication, archives and packing.

Operators read only the specified id and text columns, so other columns may have any name.
Null text is always treated as empty. Nothing else in the library depends on this package.
"""
