"""DataFrame operators over the catalog, dimension tables, store listings and local files."""
