"""Readers and writers: record logs, registries, CSV benchmark files, sinks."""
