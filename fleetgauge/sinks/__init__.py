"""Writers that update their targets atomically."""
