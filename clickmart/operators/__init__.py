"""DataFrame-to-DataFrame operators of the batch and ad-click analytics."""
