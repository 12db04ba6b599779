"""Text operations that turn a crawl into language-model training data."""
