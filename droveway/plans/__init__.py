"""Jobs that run the five pipeline stages and persist their outputs, and the end-to-end run that orchestrates them."""
