"""Table readers, message decoding, CSV import and table sinks."""
