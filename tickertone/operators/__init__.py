"""DataFrame operators. Only the stores in ``stores`` perform I/O."""
