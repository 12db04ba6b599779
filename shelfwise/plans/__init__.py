"""Plans of the shelfwise retail analytics library."""
