"""DataFrame operators: decoding, corrections, time-series scans, closes and reports."""
