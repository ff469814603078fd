"""Jobs that prepare text and vectors for training: filters, dedup, scans, tokens, packing, search."""
