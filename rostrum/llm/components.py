"""Re-export ``connected_components``, shared by the corpus operators and the logistic model."""

from rostrum.operators.components import connected_components

__all__ = ["connected_components"]
