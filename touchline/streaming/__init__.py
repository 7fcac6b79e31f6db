"""Streaming maintainers: tables kept current as source rows arrive."""
