"""Readers and writers: raw tables, landing files, manifests and fetchers."""
