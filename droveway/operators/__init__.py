"""Business logic as DataFrame-to-DataFrame transformations. Operators do not publish their output."""
