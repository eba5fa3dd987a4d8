"""Sources and sinks: declared-schema reads, bronze appends and atomic snapshot tables."""
