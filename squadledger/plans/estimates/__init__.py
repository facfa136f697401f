"""Low-cost approximations with stated error bounds, computed from sketches and samples."""
