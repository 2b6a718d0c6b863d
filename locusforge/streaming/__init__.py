"""streaming of locusforge."""
