"""Analyses of borrower contact attempts by timing, frequency, channel and location."""
