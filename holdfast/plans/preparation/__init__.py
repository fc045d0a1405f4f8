"""Jobs that transform raw subscriber rows into model inputs."""
