"""Models trained on full DataFrames. Only model parameters are collected to the driver."""
