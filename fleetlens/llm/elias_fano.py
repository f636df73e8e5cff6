"""Ascending integers in near-minimal space, with the n-th one found without decoding the rest."""

from __future__ import annotations

import numpy as np

#: One place in this many is stored in full, to start the search for the n-th integer from.
SAMPLE = 512
_HEAD = 5  # 64-bit numbers in front: count, smallest, width of low parts, bytes of low and of high parts


class EliasFano:
    """Integers as fixed-width low parts and a bit for each, placed by its high part.

    ``n`` integers below ``u`` take about ``2 + log2(u / n)`` bits each.
    """

    def __init__(self, block: bytes | memoryview):
        head = np.frombuffer(block, "<i8", _HEAD)
        self.count, self.smallest, self.width = int(head[0]), int(head[1]), int(head[2])
        low_end = 8 * _HEAD + int(head[3])
        self._low = np.frombuffer(block, np.uint8, int(head[3]), 8 * _HEAD)
        self._high = np.frombuffer(block, np.uint8, int(head[4]), low_end)
        n_samples = -(-self.count // SAMPLE)
        self._samples = np.frombuffer(block, "<u4", n_samples, low_end + int(head[4]))
        self.n_bytes = low_end + int(head[4]) + 4 * n_samples

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = np.asarray(values, np.int64)
        smallest = int(values[0]) if len(values) else 0
        shifted = values.view(np.uint64) - np.uint64(smallest % (1 << 64))
        width = max(0, (int(shifted[-1]) // len(values)).bit_length() - 1) if len(values) else 0
        places = (shifted >> np.uint64(width)).astype(np.int64) + np.arange(len(values))
        high = np.zeros(int(places[-1]) + 1 if len(values) else 0, np.uint8)
        high[places] = 1
        low = ((shifted[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
        low_bytes, high_bytes = np.packbits(low).tobytes(), np.packbits(high).tobytes()
        head = np.array([len(values), smallest, width, len(low_bytes), len(high_bytes)], "<i8")
        return head.tobytes() + low_bytes + high_bytes + places[::SAMPLE].astype("<u4").tobytes()

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, n: int) -> int:
        """The n-th integer, from the stored place before it on."""
        if not 0 <= n < self.count:
            raise IndexError(n)
        place, left = int(self._samples[n // SAMPLE]), n % SAMPLE
        if left:
            at, skip = (place + 1) // 8, (place + 1) % 8
            while True:  # each step looks at 64 bytes of high parts
                bits = np.unpackbits(self._high[at : at + 64])
                bits[:skip] = 0
                ones = np.flatnonzero(bits)
                if len(ones) >= left:
                    place = at * 8 + int(ones[left - 1])
                    break
                at, skip, left = at + 64, 0, left - len(ones)
        return self.smallest + ((place - n) << self.width) + self._low_part(n)

    def _low_part(self, n: int) -> int:
        start, end = n * self.width, (n + 1) * self.width
        bits = np.unpackbits(self._low[start // 8 : -(-end // 8)])[start % 8 : start % 8 + self.width]
        return sum(int(bit) << k for k, bit in enumerate(bits))

    def all(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self._high)) - np.arange(self.count)
        values = high.astype(np.uint64) << np.uint64(self.width)
        low = np.unpackbits(self._low, count=self.count * self.width).reshape(self.count, self.width)
        for bit in range(self.width):
            values |= low[:, bit].astype(np.uint64) << np.uint64(bit)
        return (values + np.uint64(self.smallest % (1 << 64))).view(np.int64)
