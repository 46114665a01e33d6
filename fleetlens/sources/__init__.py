"""Readers, landing steps and sinks."""
