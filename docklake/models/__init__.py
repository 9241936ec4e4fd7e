"""Statistical models of station usage."""
