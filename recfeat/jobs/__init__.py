"""File-based batch jobs and the release workflows built from them."""
