"""Structured Streaming: sources for the transaction topic, decoding, sinks and jobs."""
