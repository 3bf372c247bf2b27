"""Measure how well text windows compress against a Zstandard dictionary."""

from dataclasses import dataclass

import numpy as np
import zstandard

from tallyband.llm.words import TokenizedTexts, sizes_to_offsets, ranges

# Zstandard stores input uncompressed unless it can save several bytes, which would hide a single short match. Padding
# each window guarantees enough savings, so every match is reflected in the compressed size.
_PADDING = b"\xff" * 32


@dataclass(frozen=True)
class Windows:
    """Byte windows (`pieces`) that fully cover a batch of texts, with each text's offsets into the list (`bounds`)."""

    pieces: list[bytes]
    bounds: np.ndarray

    @classmethod
    def over(cls, tokenized: TokenizedTexts, step: int, overlap: int = 0) -> "Windows":
        counts = np.maximum(-((overlap - np.diff(tokenized.byte_bounds)) // step), 1)
        starts = (
            np.repeat(tokenized.byte_bounds[:-1], counts) + ranges(0, counts) * step
        )
        ends = np.minimum(
            starts + step + overlap, np.repeat(tokenized.byte_bounds[1:], counts)
        )
        stream = tokenized.stream.tobytes()
        windows = [
            stream[start:end] + _PADDING
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return cls(windows, sizes_to_offsets(counts))


class Compressor:
    """Compresses against a raw-content dictionary, using the given `zstandard.ZstdCompressionParameters` options."""

    def __init__(self, content: bytes, **options: int):
        parameters = zstandard.ZstdCompressionParameters(
            hash_log=18, chain_log=18, window_log=20, **options
        )
        # Zstandard sizes its hash table from the dictionary, so pad short dictionaries to keep collisions rare.
        padded = content.rjust(2**16, b"\0") + bytes(8)
        dictionary = zstandard.ZstdCompressionDict(
            padded, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        self._compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        ).compress

    def sizes(self, windows: Windows) -> np.ndarray:
        return np.fromiter(
            map(len, map(self._compress, windows.pieces)), np.int64, len(windows.pieces)
        )
