"""Readers and writers: input tables, vendor file folders, image archives and the table store."""
