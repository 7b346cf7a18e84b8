"""Vectorised hashing of the words, characters and sliding windows in a batch of texts.

The tokens of all texts are concatenated into one flat array, and a second array holds each text's token count.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the first multiplier of SplitMix64. Both are odd, with well-distributed bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values, so that nearby inputs are spread uniformly."""
    values = values ^ (values >> np.uint64(32))
    values *= MIX_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def start_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the offset of each text's first token."""
    return np.cumsum(counts) - counts


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values or matrix rows."""
    mask = np.zeros(len(values), bool)
    mask[:1] = True
    for column in np.atleast_2d(values.T):
        mask[1:] |= column[1:] != column[:-1]
    return mask


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 128-bit hashes of the whitespace-separated words, as two 64-bit rows, and the word count per text."""
    token_lists = pc.ascii_split_whitespace(texts)
    non_empty = pc.not_equal(token_lists.flatten(), "")
    counts = np.bincount(
        pc.list_parent_indices(token_lists).filter(non_empty), minlength=len(texts)
    )
    encoded = (
        token_lists.flatten()
        .filter(non_empty)
        .cast(pa.large_binary())
        .dictionary_encode()
    )
    digests = b"".join(
        map(xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(zero_copy_only=False))
    )
    return (
        np.frombuffer(digests, "<u8").reshape(-1, 2).T.take(encoded.indices, axis=1),
        counts,
    )


def windows(
    tokens: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash for each sliding window of ``width`` tokens within a text, and the window count per text.

    The hashed length doubles with each pass, so the number of passes is logarithmic in ``width``.
    """
    hashed_width = 1
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        tokens = mix64(tokens[..., :-step] * GOLDEN_GAMMA + tokens[..., step:])
        hashed_width += step
    window_counts = np.maximum(counts - width + 1, 0)
    return (
        tokens.take(concat_ranges(start_offsets(counts), window_counts), axis=-1),
        window_counts,
    )


def pad_tokens(
    tokens: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad non-empty texts shorter than ``width`` tokens, so that each yields one window."""
    pad_lengths = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    if pad_lengths.any():
        tokens = np.insert(
            tokens,
            np.repeat(np.cumsum(counts), pad_lengths),
            np.iinfo(tokens.dtype).max,
        )
    return tokens, counts + pad_lengths


def window_hash_sets(
    tokens: np.ndarray, counts: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return each text's distinct window hashes after :func:`pad_tokens`, as signed integers in ascending order."""
    hashes, counts = windows(*pad_tokens(tokens, counts, width), width)
    sorted_hashes = map(
        np.sort, np.split(hashes.view(np.int64), np.cumsum(counts)[:-1])
    )
    return [values[run_start_mask(values)] for values in sorted_hashes]


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and the code point count per text."""
    code_points = np.frombuffer(
        "".join(texts.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
    )
    return code_points, pc.utf8_length(texts).to_numpy()


def character_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 32-bit character shingle hashes of non-empty texts after :func:`pad_tokens`, and each text's start offset.

    Windows that would cross into the next text repeat their own text's first hash, so its hash set is unchanged.
    """
    code_points, counts = pad_tokens(*to_code_points(texts), width)
    hashes = np.zeros_like(code_points)
    starts = start_offsets(counts)
    for shift in range(width):
        hashes[: len(code_points) - shift] += code_points[shift:]
        hashes *= GOLDEN_GAMMA.astype(np.uint32)
    hashes ^= hashes >> np.uint32(15)
    hashes[(starts + counts)[:, None] - np.arange(1, width)] = hashes[starts, None]
    return hashes, starts
