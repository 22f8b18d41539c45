"""A wavelet matrix: a sequence of token ids stored as bit-planes that can be searched in place.

Plane k holds bit k of every id, highest first. After each plane the ids with
a 0 move to the front and those with a 1 to the back, both in order. Counting
the ones before a place (rank) follows an id down the planes; finding the
n-th one (select) follows it back up.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

# Bytes of a plane for each stored count of ones.
BLOCK = 64
# Ids that are put in order at a time, so that their places stay in the processor's cache.
STEP = 1 << 16


class WaveletMatrix:
    """``size`` ids of ``len(planes)`` bits; ``planes`` are packed bits, eight to a byte.

    ``counts`` holds the stored ``counts`` of another matrix with these planes;
    without them they are taken anew.
    """

    def __init__(self, planes: list[bytes], size: int, counts: list[bytes] | None = None):
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.size = size
        if counts is not None:
            self.counts = [np.frombuffer(c, np.int64) for c in counts]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes = []
        for k in range(bits - 1, -1, -1):
            ones = (ids >> ids.dtype.type(k) & ids.dtype.type(1)).view(np.uint8)[::ids.itemsize].astype(bool)
            planes.append(np.packbits(ones).tobytes())
            ids = np.concatenate((ids.take(np.flatnonzero(~ones)), ids.take(np.flatnonzero(ones))))
        return cls(planes, len(ids))

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.size, kind)
        for k, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.size).view(bool)
            zero, one = 0, self.size - int(np.count_nonzero(ones))
            ids[one:] |= kind(1 << k)
            above = np.empty_like(ids)
            for start in range(0, self.size, STEP):
                part, held = above[start:start + STEP], ones[start:start + STEP]
                at = np.flatnonzero(~held)
                part[at] = ids[zero:zero + len(at)]
                zero += len(at)
                at = np.flatnonzero(held)
                part[at] = ids[one:one + len(at)]
                one += len(at)
            ids = above
        return ids

    @cached_property
    def counts(self) -> list[np.ndarray]:
        """Per plane, the ones before each block."""
        found = []
        for plane in self.planes:
            ones = np.bitwise_count(np.pad(plane, (0, -len(plane) % BLOCK))).reshape(-1, BLOCK)
            found.append(np.append(0, ones.sum(axis=1, dtype=np.int64).cumsum()))
        return found

    def _ones(self, k: int, place: int) -> int:
        """Ones of plane ``k`` before ``place``."""
        block, byte = place // 8 // BLOCK, place // 8
        whole = int(np.bitwise_count(self.planes[k][block * BLOCK:byte]).sum())
        rest = int(self.planes[k][byte]) >> (8 - place % 8) if place % 8 else 0
        return int(self.counts[k][block]) + whole + rest.bit_count()

    def _zeros(self, k: int) -> int:
        return self.size - int(self.counts[k][-1])

    def _find(self, k: int, bit: int, n: int) -> int:
        """Place of the ``n``-th (from 0) ``bit`` in plane ``k``."""
        ones = self.counts[k]
        before = ones if bit else np.arange(len(ones)) * BLOCK * 8 - ones
        block = int(np.searchsorted(before, n, "right")) - 1
        bits = np.unpackbits(self.planes[k][block * BLOCK:(block + 1) * BLOCK])
        return block * BLOCK * 8 + int(np.flatnonzero(bits == bit)[n - int(before[block])])

    def __getitem__(self, place: int) -> int:
        """The id at ``place``."""
        if not 0 <= place < self.size:
            raise IndexError(place)
        token = 0
        for k, plane in enumerate(self.planes):
            bit = int(plane[place // 8]) >> (7 - place % 8) & 1
            ones = self._ones(k, place)
            place = self._zeros(k) + ones if bit else place - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` in [start, end) lie below the last plane."""
        if token >> len(self.planes):
            return 0, 0
        for k in range(len(self.planes)):
            low, high = self._ones(k, start), self._ones(k, end)
            if token >> (len(self.planes) - 1 - k) & 1:
                start, end = self._zeros(k) + low, self._zeros(k) + high
            else:
                start, end = start - low, end - high
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of ``token`` in [start, end)."""
        start, end = self._range(token, start, self.size if end is None else end)
        return end - start

    def find(self, token: int, n: int = 0) -> int:
        """Place of the ``n``-th occurrence (from 0) of ``token``, -1 when there are fewer."""
        start, end = self._range(token, 0, self.size)
        place = start + n
        if not start <= place < end:
            return -1
        for k in range(len(self.planes) - 1, -1, -1):
            bit = token >> (len(self.planes) - 1 - k) & 1
            place = self._find(k, bit, place - self._zeros(k) if bit else place)
        return place
