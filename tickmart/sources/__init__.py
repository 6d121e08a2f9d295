"""I/O for input tables, landing zone files, versioned tables and scratch directories."""
