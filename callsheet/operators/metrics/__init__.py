"""Governed metrics layer. Each metric is defined once and queried by name to keep reports consistent."""

from callsheet.operators.metrics.layer import MetricLayer
from callsheet.operators.metrics.requests import Filter, MetricRequest

__all__ = ["Filter", "MetricLayer", "MetricRequest"]
