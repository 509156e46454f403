"""Data tests that gate a build, and audits that report how loading affects the raw rows."""
