"""Limit the memory footprint of Python workers that are reused across jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa


@contextmanager
def working_memory() -> Iterator[None]:
    """Share the system allocator between Arrow and NumPy, and release freed memory to the OS on exit.

    By default, each library uses its own allocator, which retains roughly its peak memory usage. Arrays
    allocated inside the context remain valid after it exits.
    """
    previous_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        # PyArrow's release_unused() acts on the current default pool, regardless of which pool it is called on.
        system_pool.release_unused()
        pa.set_memory_pool(previous_pool)
        previous_pool.release_unused()
