"""Domain-specific DataFrame transformations. None of them modifies a data store."""
