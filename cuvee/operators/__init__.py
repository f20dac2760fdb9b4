"""Catalogue jobs as DataFrame-to-DataFrame functions."""
