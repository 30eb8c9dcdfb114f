"""Table operators: lazy ``DataFrame -> DataFrame`` functions over the archive."""
