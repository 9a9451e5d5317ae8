"""Reports over parsed requests. Time-based reports exclude requests with unparseable timestamps."""
