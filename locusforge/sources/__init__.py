"""sources of locusforge."""
