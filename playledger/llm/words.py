"""Words of many texts at once, as 64-bit fingerprints in numpy arrays.

Hashing reads Arrow's text buffer directly: no Python object is made for a
word, and texts are taken in slices of bounded size, so memory follows the
slice (or one very long text), not the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

SLICE_BYTES = 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Every ASCII byte but letters; bytes of other scripts count as letters.
NOT_LETTERS = ~np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(count: int) -> np.ndarray:
    """The first powers of the hash's base and of its inverse."""
    powers = np.stack([np.full(count, _ODD, np.uint64), np.full(count, _ODD_INVERSE, np.uint64)])
    powers[:, 0] = 1
    return np.cumprod(powers, axis=1, dtype=np.uint64)


_POWERS = _powers(SLICE_BYTES + 1)  # enough for all but long texts


def _translate(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table.tobytes()), np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


def join_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The fingerprint of ``left`` followed by ``right``; order matters."""
    with np.errstate(over="ignore"):
        return mix(left * _ODD + (right ^ (right >> np.uint64(29))) + np.uint64(1))


@dataclass
class Words:
    """Words of several texts in order: fingerprint, text number, byte range in ``data``."""

    names: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    offsets: np.ndarray  # where each text begins in ``data``, and the end of the last
    sums: np.ndarray
    back: np.ndarray

    def named(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprints of byte ranges; a range that spells a word has that word's name."""
        with np.errstate(over="ignore"):
            return mix((self.sums[end] - self.sums[start]) * self.back[start])

    def bounds(self) -> np.ndarray:
        """Where each text's words begin, and the end of the last."""
        return np.searchsorted(self.text, np.arange(len(self.offsets)))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end, and the offsets; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], np.uint8)[offsets[0] : offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, fold: bool = False) -> Words:
    """Split every text at ``separators`` (by byte); ``fold`` lower-cases A-Z first."""
    data, offsets = text_bytes(texts)
    if fold:
        data = _translate(data, _LOWER)
    inside = _translate(data, (~separators).view(np.uint8)).view(bool)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    for edges, found in ((offsets[:-1][offsets[:-1] < len(data)], first), (offsets[1:][offsets[1:] > 0] - 1, last)):
        found[edges] = inside[edges]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers, back = (_POWERS[:, : len(data) + 1] if len(data) < _POWERS.shape[1] else _powers(len(data) + 1))
    with np.errstate(over="ignore"):
        sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(_BYTE_CODES[data], powers[:-1], out=sums[1:])
        np.cumsum(sums, out=sums)
    text = np.searchsorted(offsets, start, side="right") - 1
    words = Words(start, text, start, end, data, offsets, sums, back)
    words.names = words.named(start, end)
    return words


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = np.r_[0, np.cumsum(pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))]
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
            yield batch.slice(at, upto - at)
            at = upto
        pa.default_memory_pool().release_unused()


def shingle_names(names: np.ndarray, size: int) -> np.ndarray:
    """The fingerprint of each run of ``size`` consecutive names; shorter by ``size - 1``."""
    if len(names) < size:
        return np.zeros(0, np.uint64)
    out, width = names, 1
    done, taken = None, 0
    while True:  # powers of two, joined as the bits of size say
        if size & width:
            done = out if done is None else join_names(done[: len(out) - taken], out[taken:])
            taken += width
            if taken == size:
                return done
        out = join_names(out[:-width], out[width:])
        width *= 2
