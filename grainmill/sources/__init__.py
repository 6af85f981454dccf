"""Data I/O: explicit schemas, table readers and writers, scratch storage and the tracking store."""
