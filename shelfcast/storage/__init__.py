"""Storage layer: published tables, and the history and alert stores built on them."""
