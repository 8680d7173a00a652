"""DataFrame -> DataFrame transformations over the landing tables."""
