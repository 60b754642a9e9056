"""Structured Streaming forms of the transaction load and the fraud alerts."""
