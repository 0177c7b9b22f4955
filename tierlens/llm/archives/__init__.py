"""Web archives: distributed writes and range reads of WARC records in ZIP packages."""
