"""Storage targets for job output. Only their own scratch folders are ever deleted."""
