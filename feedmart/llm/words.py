"""64-bit word and shingle fingerprints of whole texts, computed on Arrow buffers.

A word is a maximal run of characters other than the ASCII white space
(space, tab, line feed, vertical tab, form feed, carriage return).  All words
of a slice of texts are fingerprinted with a few array operations, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_SPACE = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 512 << 10
_WINDOW_BITS = 14
_WINDOW = 1 << _WINDOW_BITS
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (an invertible finaliser)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, _U)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS, _INVERSES = _powers(_BASE, _WINDOW), _powers(_INVERSE, _WINDOW)


@dataclass
class Words:
    """The words of some texts: word ``i`` of all is ``data[starts[i]:ends[i]]``.

    The words of text ``t`` are ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most`` bytes of text (a longer text stands alone)."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        done = size[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(size, done + most, side="right")))
        yield batch.slice(at, end - at)
        at = end


def split_words(texts: pa.Array, fold_case: bool = True, between: np.ndarray | None = None) -> Words:
    """Fingerprint every word; a null text has no words.

    With ``fold_case`` the letters A-Z count as a-z.  ``between`` marks which of the 256 byte
    values separate words, if it isn't the ASCII white space; the line feed must be one of them.
    """
    ended = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "\n")  # a line end closes each text
    ended = ended.cast(pa.large_binary())
    bounds = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset : ended.offset + len(ended) + 1]
    if not len(ended) or bounds[-1] == bounds[0]:
        none = np.zeros(0, np.int64)
        return Words(none.astype(_U), np.zeros(len(ended) + 1, np.int64), none, none, none.astype(np.uint8))
    data = np.frombuffer(ended.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    text_starts = bounds - bounds[0]
    space = (data == 32) | ((data - np.uint8(9)) < 5) if between is None else between[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.insert(edges, 0, 0)
    starts, ends = edges[0::2], edges[1::2]

    # Prefix sums of byte values times powers; a word's sum, divided by the power at its start.
    # One more than each byte, so that no byte counts as nothing; UTF-8 has no byte 255.
    values = data + np.uint8(1)
    if fold_case:
        values += ((data - np.uint8(65)) < 26).view(np.uint8) << 5
    sums = np.empty(len(data) + 1, _U)
    sums[0] = 0
    with np.errstate(over="ignore"):
        scale, carry = _U(1), _U(0)
        step = _U(pow(_BASE, _WINDOW, 1 << 64))
        for at in range(0, len(data), _WINDOW):
            part = sums[at + 1 : at + 1 + _WINDOW]
            np.multiply(values[at : at + _WINDOW], _POWERS[: len(part)], out=part)
            np.cumsum(part, out=part)
            part *= scale
            part += carry
            carry, scale = part[-1], scale * step
        inverse_steps = _powers(pow(_INVERSE, _WINDOW, 1 << 64), len(data) // _WINDOW + 1)
        hashes = (sums[ends] - sums[starts]) * _INVERSES[starts & (_WINDOW - 1)] * inverse_steps[starts >> _WINDOW_BITS]
    return Words(mix(hashes), np.searchsorted(starts, text_starts), starts, ends, data)


def give_back_memory(*remembered: dict) -> None:
    """Forget what a task remembered, and return memory that Arrow keeps for later to the system.

    A worker process lives on after its task, beside the JVM that then needs the memory.
    """
    for d in remembered:
        d.clear()
    pa.default_memory_pool().release_unused()


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``size`` words, and their offsets by text.

    A text with fewer words, but not none, has its whole word sequence as its only shingle.
    """
    h, offsets = words.hashes, words.offsets
    counts = np.diff(offsets)
    many = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate(([0], np.cumsum(many)))
    first = np.repeat(offsets[:-1] - out_offsets[:-1], many) + np.arange(out_offsets[-1])
    length = np.repeat(np.minimum(counts, size), many)
    out = h[first]
    for k in range(1, size):
        longer = length > k
        if longer.all():
            out = mix(out * _U(3) + h[first + k])
        else:
            out[longer] = mix(out[longer] * _U(3) + h[first[longer] + k])
    return out, out_offsets


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """For each text the sorted distinct shingle fingerprints."""
    found, offsets = shingles(split_words(texts), size)
    out = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        part = np.sort(found[start:end])
        out.append(part[np.concatenate(([True], part[1:] != part[:-1]))] if len(part) > 1 else part)
    return out
