"""Reading register tables and the versioned table store."""
