"""The warehouse model and the analyses built on it."""
