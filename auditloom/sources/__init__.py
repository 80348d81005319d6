"""Data I/O: declared schemas, exports, stored tables and scratch space."""
