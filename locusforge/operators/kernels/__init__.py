"""kernels of locusforge."""
