"""Readers and writers for tables, text files, manifests, exports and versioned output folders."""
