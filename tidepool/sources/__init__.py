"""Reading archives and side files, and writing results."""
