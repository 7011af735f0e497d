"""DataFrame transformations that work on any table with a compatible schema."""
