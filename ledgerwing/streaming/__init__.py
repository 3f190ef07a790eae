"""Structured Streaming sources, sinks and the invoice streams built from them."""
