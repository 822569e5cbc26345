"""The route changelog, the route catalog, and consistency checks between them."""
