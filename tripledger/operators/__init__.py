"""DataFrame-to-DataFrame transformations that do not depend on paths or persisted state."""
