"""DataFrame operators of the maintenance-spend model."""
