"""Storage layer: scratch space, published outputs and tables with merge support."""
