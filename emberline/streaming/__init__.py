"""Structured Streaming: keeping the fact table current as change files land."""
