"""Models, keyed loads and end-to-end jobs composed from the operators."""
