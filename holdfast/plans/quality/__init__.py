"""Jobs that validate raw subscriber rows against the data contract."""
