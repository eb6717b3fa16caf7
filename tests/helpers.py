import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "isoformat"):
        return str(v)
    return v


def as_bag(rows):
    """Rows as a multiset of plain tuples, for order-free comparison."""
    return Counter(tuple(_norm(x) for x in r) for r in rows)
