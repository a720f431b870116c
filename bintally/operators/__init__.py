"""DataFrame transformations that are independent of where their inputs are stored."""
