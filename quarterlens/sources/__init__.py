"""Readers and writers: declared schemas, stored tables, landed responses."""
