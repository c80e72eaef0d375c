"""Primary and foreign key checks for file-based tables, which do not enforce constraints."""
