"""Allocator tuning that lets a Python worker reuse array memory across batches.

By default, malloc returns large freed allocations to the OS. Faulting those pages back in can
cost more than the computation itself, especially in a virtual machine.
"""

import ctypes
import inspect
import platform
from collections.abc import Callable
from functools import cache, wraps

# Parameter constants from mallopt(3).
_M_TRIM_THRESHOLD = -1
_M_MMAP_THRESHOLD = -3

_TRIM_THRESHOLD_BYTES = 384 << 20
_MMAP_THRESHOLD_BYTES = 32 << 20


def reusing_memory(task: Callable) -> Callable:
    """Wrap a function so its worker retains up to 384 MB of free heap from the first call on.

    This doesn't affect results and is a no-op without glibc.
    """

    @wraps(task)
    def wrapper(*args):
        _configure_malloc()
        return task(*args)

    # Spark counts the parameters to decide whether to pass the grouping key.
    wrapper.__signature__ = inspect.signature(task)
    return wrapper


@cache
def _configure_malloc() -> None:
    if platform.libc_ver()[0] == "glibc":
        mallopt = ctypes.CDLL(None).mallopt
        mallopt(_M_MMAP_THRESHOLD, _MMAP_THRESHOLD_BYTES)
        mallopt(_M_TRIM_THRESHOLD, _TRIM_THRESHOLD_BYTES)
