"""NumPy helpers that tasks apply to one Arrow batch, where no built-in expression fits."""
