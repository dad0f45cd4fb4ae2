"""Read deliveries and tables, and write stage outputs and the registry."""
