"""Readers and writers: the catalogue tables, CSV/JSON sinks, notes-store files and listing pages."""
