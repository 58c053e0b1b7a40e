"""Readers for folders, databases and data lake files. Failed reads raise instead of returning an empty table."""
