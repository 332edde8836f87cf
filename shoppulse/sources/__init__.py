"""Reading and writing: stored tables, raw event topics, changelog and served-table sinks."""
