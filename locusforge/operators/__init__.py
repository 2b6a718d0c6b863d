"""operators of locusforge."""
