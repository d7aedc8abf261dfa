"""DataFrame transformations: `clustering`, `graph` and `matrix`."""
