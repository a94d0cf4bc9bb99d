"""Training data preparation for language models: filtering, deduplication, scoring, mixing and layout.

Nothing else in the library depends on this package. Its operators share these conventions:

- They read only the specified columns, so other input columns never collide with internal ones.
  Operators that pass input columns through overwrite any that share a name with an output column.
- Empty input produces an empty result with the usual schema.
- Texts are never truncated, regardless of length.
- All randomness comes from hashing the row with a seed, so reruns and task retries are deterministic.
"""
