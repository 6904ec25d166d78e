"""Selection, validation and extraction of the published archives."""
