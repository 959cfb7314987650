"""Jobs: read tables from a folder or store, run transforms, write results."""
