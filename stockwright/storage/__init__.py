"""Storage for job results: shared working directories, versioned outputs and persistent tables."""
