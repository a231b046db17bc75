"""Sources and sinks: table readers, the positions store, geo lookups, the request side."""
