"""Structured Streaming jobs over register and ledger files."""
