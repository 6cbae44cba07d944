"""Marts and reports as DataFrame-to-DataFrame functions."""
