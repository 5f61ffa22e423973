"""DataFrame-to-DataFrame operators over the conformed tables."""
