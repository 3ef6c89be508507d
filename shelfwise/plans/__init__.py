"""The reports and jobs, written as DataFrame-in, DataFrame-out functions."""
