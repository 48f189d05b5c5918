"""Readers and writers: table folders, delivered CSV text and files, the level dictionary."""
