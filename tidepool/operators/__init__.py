"""DataFrame operators over archive lines and parsed activities."""
