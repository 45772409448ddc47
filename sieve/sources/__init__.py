"""Where data comes from and goes to: landed batch files and stored tables."""
