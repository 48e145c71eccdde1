"""Composed jobs: the model graph, the warehouse build and audit, metrics and reports."""
