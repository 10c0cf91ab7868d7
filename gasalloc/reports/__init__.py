"""DataFrame transformations that report on allocations, the registry and the weather feed."""
