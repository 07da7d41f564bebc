"""DataFrame transformations that derive each layer from the previous one without writing output."""
