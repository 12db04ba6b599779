"""Operators of the shelfwise retail analytics library."""
