"""DataFrame transformations. None of them modifies a vault table."""
