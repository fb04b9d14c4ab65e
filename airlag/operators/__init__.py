"""DataFrame operators that transform raw flights into training data."""
