"""Structured Streaming jobs for the point-of-sale (POS) feed and the nightly sales batches."""
