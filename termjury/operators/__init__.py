"""DataFrame -> DataFrame operators of a review."""
