"""Datasets for the visuals on the report pages.

Each visual is a function of a semantic model and a filter context. Sales visuals default to the latest twelve
complete months. Visuals group by display name, as charts do, so entities with the same name are aggregated together.
"""
