"""Sources of the shelfwise retail analytics library."""
