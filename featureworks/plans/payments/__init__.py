"""Anonymised payments: profiling, class balancing and logistic regression for fraud detection."""
