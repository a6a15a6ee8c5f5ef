"""DataFrame transformations that build the lake's tables and reports."""
