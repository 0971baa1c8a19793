"""Find shared conversation prefixes, which training or serving only needs to compute once."""
