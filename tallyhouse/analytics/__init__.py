"""Analytics beyond the report pages: stock history, order tracing, category rollups, sketches and models."""
