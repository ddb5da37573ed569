"""DataFrame to DataFrame steps with keys, categories and measures as parameters."""
