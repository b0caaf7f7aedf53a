"""Text preprocessing for LLM training: filtering, deduplication, tokenization and search.

All operators follow the same conventions. Words are delimited by ASCII whitespace. Extra input
columns never affect the result, and an output column overwrites any input column of the same
name. Empty input produces empty output.
"""
