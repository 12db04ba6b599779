"""Streaming of the shelfwise retail analytics library."""
