"""Single-step DataFrame transformations, independent of storage locations and table names."""
