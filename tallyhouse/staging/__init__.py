"""Staging layer: source tables joined to their headers and normalized to one sign convention."""
