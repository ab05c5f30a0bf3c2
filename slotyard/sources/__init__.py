"""Readers and writers: input tables, file listings, the CSV scan and the sinks."""
