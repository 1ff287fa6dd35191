"""Readers and writers: tables, archives, the match topic, landing folders, the document store."""
