"""Row-level expression builders. Every function takes and returns Spark SQL expression strings."""
