"""DataFrame transformations that build the two ledgers from raw inputs."""
