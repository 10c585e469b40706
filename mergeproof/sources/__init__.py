"""I/O for exports, CSV sheets, report directories, catalog tables and scratch space."""
