"""functions of meterseries."""
