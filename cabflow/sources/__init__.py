"""Table scans, declared schemas, validated loads and sinks."""
