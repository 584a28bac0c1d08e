"""Input readers, table storage, and file import and export."""
