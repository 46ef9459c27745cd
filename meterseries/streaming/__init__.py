"""streaming of meterseries."""
