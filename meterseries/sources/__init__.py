"""sources of meterseries."""
