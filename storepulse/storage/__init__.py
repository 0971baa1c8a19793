"""Storage layer: scratch space, atomically published tables and tables merged by key."""
