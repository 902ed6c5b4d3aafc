"""Block encoding of token ids with a static range asymmetric numeral system (rANS; Duda 2013; Giesen 2014).

Token ``i`` of a block is assigned to lane ``i % lanes``. Each lane has a 64-bit state, and all lanes share one
stream of 32-bit words, so one vectorized step advances all of them. A checkpoint stores the states and the
stream position at the start of each segment of steps; decoding can start from any checkpoint.

Block layout (little-endian)::

    header       magic "rANS", frequency table checksum, token count, lanes, steps per segment (4 bytes each)
    checkpoints  per segment: stream position (4), CRC-32 of its token ids (4), lane states (8 each)
    stream       32-bit words
    trailer      CRC-32 of all the above
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from wakeline.llm.tokenizing import ID_TYPE

MAX_LANES = 1024
SEGMENT_STEPS = 256

_MAGIC = b"rANS"
_HEADER_FORMAT = "<4sIIII"
_WORD_BITS = np.uint64(32)
_STATE_LOWER_BOUND = np.uint64(1 << 31)


class CorruptBlockError(ValueError):
    """A block is damaged, or was written with another frequency table."""


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to a power of two, with at least 1 for every observed id."""
    seen = counts > 0
    if not seen.any():
        return np.zeros(len(counts), np.int64)
    total = 1 << max(12, int(seen.sum()).bit_length() + 5)
    frequencies = (counts / counts.sum() * (total - seen.sum())).astype(np.int64) + seen
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


def serialize_frequency_table(counts: np.ndarray) -> bytes:
    """Scale token counts and serialize them as one 32-bit frequency per id, compressed with zlib."""
    return zlib.compress(scale_counts(counts).astype("<u4"))


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype(
        [("position", "<u4"), ("crc32", "<u4"), ("states", "<u8", (lanes,))]
    )


class BlockCoder:
    """Encodes and decodes independent blocks using one table from :func:`serialize_frequency_table`."""

    def __init__(self, table: bytes):
        self.table = table
        frequencies = np.frombuffer(zlib.decompress(table), "<u4")
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        self._id_at_slot = np.repeat(
            np.arange(len(frequencies), dtype=ID_TYPE), frequencies
        )
        self._bits = np.uint64(max(len(self._id_at_slot).bit_length() - 1, 0))
        self._checksum = zlib.crc32(frequencies)

    def encode(
        self, ids: np.ndarray, max_lanes: int = MAX_LANES, steps: int = SEGMENT_STEPS
    ) -> bytes:
        if len(ids) and (
            ids.max() >= len(self._frequencies) or not self._frequencies[ids].all()
        ):
            raise ValueError("The frequency table lacks an id of this block")
        lanes = min(max_lanes, len(ids) // steps + 1)
        segments = [
            ids[start : start + lanes * steps]
            for start in range(0, len(ids), lanes * steps)
        ]
        checkpoints = np.zeros(len(segments), _checkpoint_dtype(lanes))
        states = np.full(lanes, _STATE_LOWER_BOUND)
        streams = []
        for index, segment in reversed(list(enumerate(segments))):
            streams.insert(0, self._push(states, segment))
            checkpoints[index] = (0, zlib.crc32(segment.astype(ID_TYPE)), states)
        checkpoints["position"] = np.cumsum([0, *map(len, streams)])[:-1]
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, self._checksum, len(ids), lanes, steps
        )
        body = b"".join([header, checkpoints.tobytes(), *streams])
        return body + struct.pack("<I", zlib.crc32(body))

    def _push(self, states: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Encode ids into ``states`` in place, last step first, and return the emitted words in decoding order."""
        frequencies = self._frequencies[ids]
        starts = self._starts[ids]
        limits = frequencies << (np.uint64(63) - self._bits)
        words = []
        for offset in reversed(range(0, len(ids), len(states))):
            step = slice(offset, offset + len(states))
            active_states = states[: len(ids) - offset]
            overflow_lanes = (active_states >= limits[step]).nonzero()[0]
            words.append(active_states[overflow_lanes])
            active_states[overflow_lanes] = words[-1] >> _WORD_BITS
            quotient, remainder = np.divmod(active_states, frequencies[step])
            active_states[:] = (quotient << self._bits) + remainder + starts[step]
        return np.concatenate(words[::-1]).astype("<u4")

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, decoding only the segments that contain them."""
        body = memoryview(block)[:-4]
        header_size = struct.calcsize(_HEADER_FORMAT)
        if (
            len(body) < header_size
            or block[:4] != _MAGIC
            or block[-4:] != struct.pack("<I", zlib.crc32(body))
        ):
            raise CorruptBlockError("The block does not match its checksum")
        _, table_checksum, count, lanes, steps = struct.unpack_from(
            _HEADER_FORMAT, body
        )
        if table_checksum != self._checksum:
            raise CorruptBlockError(
                "The block was written with another frequency table"
            )
        span, stop = lanes * steps, count if stop is None else min(stop, count)
        checkpoints = np.frombuffer(
            body, _checkpoint_dtype(lanes), -(-count // span), header_size
        )
        stream = np.frombuffer(body, "<u4", offset=header_size + checkpoints.nbytes)
        offset = start - start % span
        parts = [
            self._pop(checkpoints[i // span], stream, min(span, count - i))
            for i in range(offset, stop, span)
        ]
        return np.concatenate([np.empty(0, ID_TYPE), *parts])[
            start - offset : stop - offset
        ]

    def _pop(self, checkpoint: np.void, stream: np.ndarray, count: int) -> np.ndarray:
        states = checkpoint["states"].copy()
        position = int(checkpoint["position"])
        ids = np.empty(count, ID_TYPE)
        mask = np.uint64(len(self._id_at_slot) - 1)
        for offset in range(0, count, len(states)):
            states = states[: count - offset]
            slots = states & mask
            step_ids = self._id_at_slot.take(slots.view(np.int64)).astype(np.intp)
            ids[offset : offset + len(states)] = step_ids
            states = (
                self._frequencies.take(step_ids) * (states >> self._bits)
                + slots
                - self._starts.take(step_ids)
            )
            underflow = (states < _STATE_LOWER_BOUND).nonzero()[0]
            states[underflow] = (states[underflow] << _WORD_BITS) | stream[
                position : position + len(underflow)
            ]
            position += len(underflow)
        if zlib.crc32(ids) != checkpoint["crc32"]:
            raise CorruptBlockError("The decoded ids do not match their checksum")
        return ids
