"""Sources and sinks: declared schemas, day-partitioned readers and writers."""
