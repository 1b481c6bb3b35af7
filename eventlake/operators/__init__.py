"""DataFrame operators: parsing, file-list handling, models and analytics."""
