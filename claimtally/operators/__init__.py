"""DataFrame-to-DataFrame transformations. They access no paths other than the shared scratch directory."""
