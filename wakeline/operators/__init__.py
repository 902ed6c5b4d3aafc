"""DataFrame-to-DataFrame operators, each processing all vessels at once."""
