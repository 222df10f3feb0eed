"""Models trained on the brewery directory."""
