"""Feature hashing in plain Python, to check bucket numbers without Spark."""

SEED = 42
_MASK = 0xFFFFFFFF


def murmur3_plain(data: bytes, seed: int = SEED) -> int:
    """Standard MurmurHash3 x86 32-bit of ``data``, signed."""
    c1, c2 = 0xCC9E2D51, 0x1B873593

    def mix_k1(k: int) -> int:
        k = (k * c1) & _MASK
        k = ((k << 15) | (k >> 17)) & _MASK
        return (k * c2) & _MASK

    h = seed & _MASK
    n = len(data)
    for i in range(0, n - n % 4, 4):
        h ^= mix_k1(int.from_bytes(data[i:i + 4], "little"))
        h = ((h << 13) | (h >> 19)) & _MASK
        h = (h * 5 + 0xE6546B64) & _MASK
    tail = data[n - n % 4:]
    if tail:
        h ^= mix_k1(int.from_bytes(tail, "little"))
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & _MASK
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & _MASK
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h
