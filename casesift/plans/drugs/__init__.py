"""Drug names, drug combinations and their reactions."""
