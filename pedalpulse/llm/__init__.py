"""Text preprocessing for LLM training: filtering, deduplication, scoring and tokenization.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual output schema.
- Operators that add columns overwrite those with the same names and preserve all others.
- Intermediate tables are written to shared storage, so losing an executor only reruns active tasks.
"""
