"""DataFrame transformations that make up the purchase plan."""
