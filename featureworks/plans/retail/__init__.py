"""Online retail fraud detection: order enrichment from IP addresses and line items, and fraud classifiers."""
