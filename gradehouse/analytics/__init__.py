"""Reports over the star schema. Each takes a `Star`, so it can run on either the stored warehouse or raw sources."""
