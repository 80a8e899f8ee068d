"""Readers, the delivery merge, text-extract parsing, universes and sinks."""
