"""Reduce the Python driver's memory usage between the stages of a long-running job."""

from __future__ import annotations

import ctypes
import gc
import sys

import pyarrow as pa


def release_freed_memory() -> None:
    """Return freed memory, such as arrays from model fitting, to the OS. Allocators would otherwise retain it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
