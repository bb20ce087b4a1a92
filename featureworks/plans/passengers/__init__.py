"""Passenger survival: data cleaning, feature encoding and classifier comparison."""
