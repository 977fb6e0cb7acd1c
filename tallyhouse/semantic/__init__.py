"""The semantic layer: governed measures, filter contexts, and the views built from them."""
