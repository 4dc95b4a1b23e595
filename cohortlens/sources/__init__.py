"""Readers and writers: the seven course tables with declared types, and exact-text header CSV."""
