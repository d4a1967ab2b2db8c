"""Sources and sinks: meter files, reading and result topics."""
