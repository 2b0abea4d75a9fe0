"""Sources and sinks: header-bound CSV landing and write-once versioned table storage."""
