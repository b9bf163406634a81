"""Composing loads: step chains, multi-sink fan-out and JSON-described loads."""
from relayline.plans.config import LoadTreeError, run_load_tree, validate_load_tree

__all__ = [
    "LoadTreeError",
    "run_load_tree",
    "validate_load_tree",
]
