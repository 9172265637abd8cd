"""Readers: stored tables, landed responses and fetches over HTTP or files."""
