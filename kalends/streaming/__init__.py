"""Structured Streaming jobs over the device event stream and the ledger."""
