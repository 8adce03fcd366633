"""General-purpose DataFrame operations designed to handle key skew."""
