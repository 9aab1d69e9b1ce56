"""Static range asymmetric numeral system (rANS) codec (Duda 2013) with interleaved coders (Giesen 2014).

A frame stores a sequence of token ids. All integers are little-endian:

    header     magic, number of ids, ids per block, table size in bytes
    table      zlib-compressed id frequencies, normalised to 2**20 and shared by all blocks in the frame
    directory  one checkpoint per block: offset of its first word, CRC-32 of its ids, coder states
    checksum   CRC-32 of the header, table and directory
    words      32-bit words, in block order

Within a block, id ``i`` is assigned to coder ``i % LANES`` and the coders share one word stream. A block
depends only on the table and its checkpoint, so any range of blocks decodes independently in one vectorised pass.
"""

import struct
import zlib

import numpy as np

MAGIC = b"rANS0001"
LANES = 8
BLOCK_TOKENS = 8192
SCALE_BITS = 20

_SCALE = 1 << SCALE_BITS
_STATE_LOWER_BOUND = 1 << 31
_WORD_DTYPE = np.dtype("<u4")
_HEADER = struct.Struct("<8sQII")
_CHECKSUM = struct.Struct("<I")
_CHECKPOINT_DTYPE = np.dtype(
    [("first_word", "<u4"), ("crc", "<u4"), ("states", "<u8", LANES)]
)


class CorruptFrameError(ValueError):
    """Raised when a frame is malformed or fails checksum validation."""


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to ``2**SCALE_BITS``, giving every observed id a frequency of at least 1."""
    observed = counts > 0
    if observed.sum() > _SCALE:
        raise ValueError(f"a frame holds at most {_SCALE:,} different ids")
    frequencies = counts * (_SCALE - observed.sum()) // counts.sum() + observed
    frequencies[counts.argmax()] += _SCALE - frequencies.sum()
    return frequencies.astype(np.uint64)


def encode(ids: np.ndarray, block_tokens: int = BLOCK_TOKENS) -> bytes:
    """Encode one or more token ids as a frame, padding the last block with the most frequent id."""
    counts = np.bincount(ids)
    frequencies = normalize_frequencies(counts)
    cum_frequencies = np.cumsum(frequencies) - frequencies
    n_steps = -(-min(block_tokens, len(ids)) // LANES)
    blocks = np.full(
        (-(-len(ids) // (n_steps * LANES)), n_steps, LANES),
        counts.argmax(),
        _WORD_DTYPE,
    )
    blocks.reshape(-1)[: len(ids)] = ids

    states = np.full((len(blocks), LANES), _STATE_LOWER_BOUND, np.uint64)
    ids_by_step = np.ascontiguousarray(blocks.swapaxes(0, 1))
    words = np.empty(ids_by_step.shape, _WORD_DTYPE)
    emitted = np.empty(ids_by_step.shape, bool)
    for step in reversed(range(n_steps)):
        symbols = ids_by_step[step].astype(np.intp)
        frequency = frequencies[symbols]
        needs_renorm = states >= frequency << (63 - SCALE_BITS)
        words[step], emitted[step] = states, needs_renorm
        quotient, remainder = np.divmod(
            np.where(needs_renorm, states >> 32, states), frequency
        )
        states = (quotient << SCALE_BITS) + remainder + cum_frequencies[symbols]

    words_per_block = emitted.sum(axis=0).sum(axis=1)
    directory = np.empty(len(blocks), _CHECKPOINT_DTYPE)
    directory["first_word"], directory["states"] = (
        np.cumsum(words_per_block) - words_per_block,
        states,
    )
    directory["crc"] = [zlib.crc32(block) for block in blocks]
    table = zlib.compress(frequencies.astype(_WORD_DTYPE).tobytes())
    metadata = (
        _HEADER.pack(MAGIC, len(ids), n_steps * LANES, len(table))
        + table
        + directory.tobytes()
    )
    return (
        metadata
        + _CHECKSUM.pack(zlib.crc32(metadata))
        + words.swapaxes(0, 1)[emitted.swapaxes(0, 1)].tobytes()
    )


class Frame:
    """An encoded sequence of token ids. The header, table and directory are checksum-verified on construction."""

    def __init__(self, content: bytes):
        if len(content) < _HEADER.size or not content.startswith(MAGIC):
            raise CorruptFrameError("this is not a frame of token ids")
        _, self.n_tokens, self.block_tokens, table_bytes = _HEADER.unpack_from(content)
        n_blocks = -(-self.n_tokens // max(self.block_tokens, 1))
        table_end = _HEADER.size + table_bytes
        metadata_end = table_end + n_blocks * _CHECKPOINT_DTYPE.itemsize
        if content[metadata_end : metadata_end + _CHECKSUM.size] != _CHECKSUM.pack(
            zlib.crc32(content[:metadata_end])
        ):
            raise CorruptFrameError("the head of the frame does not match its checksum")
        self._frequencies = np.frombuffer(
            zlib.decompress(content[_HEADER.size : table_end]), _WORD_DTYPE
        )
        self._directory = np.frombuffer(content, _CHECKPOINT_DTYPE, n_blocks, table_end)
        # Word 0 is the checksum, so a coder that consumes no word still has a valid index. Copying aligns the buffer.
        self._words = np.frombuffer(
            content,
            _WORD_DTYPE,
            (len(content) - metadata_end) // _WORD_DTYPE.itemsize,
            metadata_end,
        ).copy()

    def decode(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Return the ids at positions ``[start, end)``, decoding and verifying only the blocks that contain them."""
        end = self.n_tokens if end is None else end
        first_block = start // self.block_tokens
        checkpoints = self._directory[first_block : -(-end // self.block_tokens)]
        frequencies = self._frequencies.astype(np.int64)
        cum_frequencies = np.cumsum(frequencies) - frequencies
        slot_to_symbol = np.repeat(
            np.arange(len(frequencies), dtype=_WORD_DTYPE), frequencies
        )

        states = checkpoints["states"].astype(np.int64)
        read_positions = checkpoints["first_word"].astype(np.int64)[:, None]
        ids_by_step = np.empty(
            (self.block_tokens // LANES, len(checkpoints), LANES), _WORD_DTYPE
        )
        for step in range(len(ids_by_step)):
            slots = states & (_SCALE - 1)
            ids_by_step[step] = symbols = slot_to_symbol[slots].astype(np.intp)
            states = (
                frequencies[symbols] * (states >> SCALE_BITS)
                + slots
                - cum_frequencies[symbols]
            )
            needs_renorm = states < _STATE_LOWER_BOUND
            read_positions = read_positions[:, -1:] + np.cumsum(needs_renorm, axis=1)
            states = np.where(
                needs_renorm,
                states << 32 | self._words.take(read_positions, mode="clip"),
                states,
            )

        blocks = np.ascontiguousarray(ids_by_step.swapaxes(0, 1))
        at_initial_state = (states == _STATE_LOWER_BOUND).all(axis=1)
        for block_index, (block, crc, state_valid) in enumerate(
            zip(blocks, checkpoints["crc"], at_initial_state), first_block
        ):
            if zlib.crc32(block) != crc or not state_valid:
                raise CorruptFrameError(
                    f"block {block_index} does not match its checksum"
                )
        base_offset = first_block * self.block_tokens
        return blocks.reshape(-1)[start - base_offset : end - base_offset]
