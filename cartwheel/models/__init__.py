"""Models trained on the star schema. Those with a ``cutoff`` train only on facts before it."""
