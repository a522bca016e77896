"""DataFrame -> DataFrame transforms, usable in batch and in streams."""
