"""Readers and writers: named tables, the series catalog, the landing log, the store."""
