"""Composite jobs built from the sources, operators and sinks."""
