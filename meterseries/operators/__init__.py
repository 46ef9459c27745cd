"""operators of meterseries."""
