"""Readers and writers: posts, the raw feed, language resources and job outputs."""
