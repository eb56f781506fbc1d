"""Domain-agnostic DataFrame operators based on keys, timestamps and ordering."""
