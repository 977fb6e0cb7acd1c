"""The star schema: five dimension tables and four fact tables."""
