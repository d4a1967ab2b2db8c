"""Column functions: decoding and validation, times, rendering."""
