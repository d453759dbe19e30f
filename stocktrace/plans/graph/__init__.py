"""Building, querying and validating the entity graph."""
