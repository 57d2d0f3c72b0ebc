"""A cache for values that are asked for again and again within a task."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any


class Remembered(dict):
    """Values by key, each worked out when first asked for."""

    def __init__(self, work_out: Callable[[str], Any]):
        super().__init__()
        self.work_out = work_out

    def __missing__(self, key: str) -> Any:
        value = self[key] = self.work_out(key)
        return value
