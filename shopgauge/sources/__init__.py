"""Sources and sinks: raw exports in, typed tables and snapshots out."""
