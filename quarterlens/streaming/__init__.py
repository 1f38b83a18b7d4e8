"""Structured Streaming variants of the load and feature jobs."""
