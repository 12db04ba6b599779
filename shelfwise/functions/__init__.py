"""Functions of the shelfwise retail analytics library."""
