"""Jobs: sync, pricing rebuild, refresh, reports and the named query instances."""
