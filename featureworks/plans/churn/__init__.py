"""Subscriber churn: joined views, column profiling and a random forest classifier."""
