"""Registry of jobs and their test scenarios."""

from __future__ import annotations

import inspect

from callsheet.plans import (
    events,
    metrics,
)

# Maps each end-to-end test scenario to its (session fixture, data directory fixture).
SCENARIO_FIXTURES = {
    "sample": ("spark", "small_dir"),
    "messy": ("strained", "messy_dir"),
    "empty": ("spark", "empty_dir"),
}
