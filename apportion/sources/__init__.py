"""Reading stored tables and feeds, and the versioned table store."""
