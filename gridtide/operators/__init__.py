"""DataFrame transformations, independent of storage paths. Missing numbers must be null, not NaN."""
