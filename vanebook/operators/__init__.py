"""General-purpose DataFrame transformations, designed for skewed data in which one key may hold most rows."""
