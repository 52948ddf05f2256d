"""Runnable plans: each analysis bound to a stored dataset folder, and the
suite that runs them all."""
