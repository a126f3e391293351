"""DataFrame transformations that implement each step of the scan."""
