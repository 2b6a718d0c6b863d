"""functions of locusforge."""
