"""Text preprocessing for language models: filtering, deduplication, pseudonymization, tokenization and sharding.

Nothing else in the library imports this package. Its operators share three conventions:

- Output columns overwrite input columns with the same name. Other columns pass through unchanged.
- Texts are never truncated. Invalid UTF-8 bytes are decoded as U+FFFD.
- Empty input produces an empty result with the usual schema.
"""
