"""Table operations built from DataFrame transformations."""
