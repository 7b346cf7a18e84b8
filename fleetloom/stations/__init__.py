"""The station feed: drop files are landed, cataloged and published as a mapping between two ID systems."""
