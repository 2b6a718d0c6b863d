"""plans of locusforge."""
