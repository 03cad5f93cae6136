"""Text corpus preprocessing for language model training. Nothing else in the library depends on it.

Each operator documents how it handles nulls, ties and duplicates. All follow these rules:

* Texts are never truncated, regardless of length.
* Empty input produces an empty result with the usual schema.
* An operator reads only its documented input columns. Others are ignored or passed through
  unchanged, even if their names collide with the operator's own columns.
"""
