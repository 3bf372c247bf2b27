"""Split batches of texts into words using array operations, without creating a Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE, END = ord(" "), ord("\n")

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets: each text's start, followed by the end of the last."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert the texts to Python strings. Several times faster than `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


class TokenizedTexts:
    """A batch of texts as one token stream: each text's words, followed by a line feed as its end-of-text token.

    Every token has one leading space, so "A  b" and "" become " A b \\n \\n". Words are the runs of bytes between
    `separators`, which must include the space and the line feed. If `lower` is set, ASCII letters are lowercased.

    `stream` holds the bytes, `token_bounds` the byte offsets of the tokens, and `text_bounds` the index of each
    text's first token.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ):
        mapping = bytes.maketrans(separators, b" " * len(separators))
        delimited, offsets = to_utf8_buffers(
            pc.binary_join_element_wise("", texts.cast(pa.string()), "\n", " ")
        )
        mapped = np.frombuffer(
            bytearray(delimited).translate(mapping.lower() if lower else mapping),
            np.uint8,
        )
        mapped[offsets[1:] - 1] = END
        is_non_space = mapped != SPACE
        self.stream = mapped[is_non_space | np.roll(is_non_space, -1)]
        self.token_bounds = np.append(
            np.flatnonzero(self.stream == SPACE), len(self.stream)
        )
        self.text_bounds = np.append(
            0, np.flatnonzero(self.stream[self.token_bounds[1:] - 1] == END) + 1
        )

    @cached_property
    def word_counts(self) -> np.ndarray:
        return np.diff(self.text_bounds) - 1

    @cached_property
    def byte_bounds(self) -> np.ndarray:
        """The byte offset of each text in the stream."""
        return self.token_bounds[self.text_bounds]

    def tokens(self) -> pa.Array:
        """Return all tokens, each with its leading space."""
        offsets = pa.py_buffer(self.token_bounds)
        stream = pa.py_buffer(self.stream)
        return pa.LargeStringArray.from_buffers(
            len(self.token_bounds) - 1, offsets, stream
        )

    def sum_by_text(self, per_token: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            per_token, self.text_bounds[:-1], dtype=np.result_type(per_token, np.int64)
        )
