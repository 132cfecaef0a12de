"""Graph-building DataFrame operators: unnesting, dense ids, node and edge tables."""
