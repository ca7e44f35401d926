"""Parameter checks, run before any data is read."""

from __future__ import annotations

import math


def check_count(name: str, value, *, allow_none: bool = False) -> None:
    """A cap or threshold must be a non-negative integer (or None if allowed)."""
    if value is None:
        if allow_none:
            return
        raise ValueError(f"{name} must not be None")
    if isinstance(value, bool) or not isinstance(value, int):
        raise ValueError(f"{name} must be an integer, got {value!r}")
    if value < 0:
        raise ValueError(f"{name} must be >= 0, got {value}")


def check_fraction(name: str, value) -> None:
    """A confidence threshold must lie in [0, 1]."""
    if value is None or isinstance(value, bool) or not isinstance(value, (int, float)):
        raise ValueError(f"{name} must be a number, got {value!r}")
    if math.isnan(value) or value < 0 or value > 1:
        raise ValueError(f"{name} must lie between 0 and 1, got {value}")


def check_mining_params(*, num_items=100, num_users=None, min_support=100,
                        min_pair_support=1, min_confidence=0.7) -> None:
    """Validate the parameters of one rule-mining run."""
    check_count("num_items", num_items, allow_none=True)
    check_count("num_users", num_users, allow_none=True)
    check_count("min_support", min_support)
    check_count("min_pair_support", min_pair_support)
    check_fraction("min_confidence", min_confidence)
