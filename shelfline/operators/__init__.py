"""DataFrame operators of the catalog engine, grouped by concern."""
