"""Where byte-level BPE splits a text, found by array operations instead of a regex.

The split pattern reads a text from left to right: a contraction such as ``'ll``, or a run
of letters, of digits or of other marks with one space before it, or white space.  Whether
a character starts a piece depends on what came before, which a small automaton carries.
Each character is a function from the automaton's states to states; such functions
compose associatively, so the state before every character comes from a prefix scan over
numbered functions, many rows at a time, with no loop over characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken

from tabprep.llm.texts import binary_values

# Symbols: what the automaton needs to know about a character.
SPACE, OTHER_SPACE, LETTER, DIGIT, MARK, APOSTROPHE, SUFFIX, SUFFIX_PAIR = range(8)
# States: what the piece read so far is.
FRESH, AFTER_SPACE, LETTERS, DIGITS, MARKS, QUOTED, IN_PAIR = range(7)

# The state after each symbol (column), from each state (row).
NEXT = np.array(
    [
        # space       other  letter   digit   mark   apostrophe suffix  pair
        [AFTER_SPACE, FRESH, LETTERS, DIGITS, MARKS, QUOTED, LETTERS, LETTERS],  # FRESH
        [AFTER_SPACE, FRESH, LETTERS, DIGITS, MARKS, MARKS, LETTERS, LETTERS],  # AFTER_SPACE
        [AFTER_SPACE, FRESH, LETTERS, DIGITS, MARKS, QUOTED, LETTERS, LETTERS],  # LETTERS
        [AFTER_SPACE, FRESH, LETTERS, DIGITS, MARKS, QUOTED, LETTERS, LETTERS],  # DIGITS
        [AFTER_SPACE, FRESH, LETTERS, DIGITS, MARKS, MARKS, LETTERS, LETTERS],  # MARKS
        [AFTER_SPACE, FRESH, LETTERS, DIGITS, MARKS, MARKS, FRESH, IN_PAIR],  # QUOTED
        [AFTER_SPACE, FRESH, FRESH, DIGITS, MARKS, QUOTED, FRESH, FRESH],  # IN_PAIR
    ],
    np.uint8,
)
# Whether a symbol that is not white space starts a piece in each state.
STARTS = np.array(
    [
        [0, 0, 1, 1, 1, 1, 1, 1],
        [0, 0, 0, 0, 0, 0, 0, 0],
        [0, 0, 0, 1, 1, 1, 0, 0],
        [0, 0, 1, 0, 1, 1, 1, 1],
        [0, 0, 1, 1, 0, 0, 1, 1],
        [0, 0, 1, 1, 0, 0, 0, 0],
        [0, 0, 0, 0, 0, 0, 0, 0],
    ],
    bool,
)
BLOCK = 1 << 20
# Bytes of text scanned together; the scan takes some 25 times as much memory.
GROUP_BYTES = 1 << 20


@cache
def symbol_table() -> np.ndarray:
    """The symbol of every code point, by the Unicode version of the tiktoken library."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    table = np.full(0x110000, MARK, np.uint8)
    ranks = {bytes([b]): b for b in range(256)}
    for pattern, symbol in ((r"\p{L}", LETTER), (r"\p{N}", DIGIT), (r"\s", OTHER_SPACE)):
        matcher = tiktoken.Encoding("class", pat_str=pattern + "+", mergeable_ranks=ranks, special_tokens={})
        table[code_points(bytes(matcher.encode_ordinary(every)).decode())] = symbol
    table[ord(" ")] = SPACE
    table[ord("'")] = APOSTROPHE
    table[[ord(c) for c in "stmd"]] = SUFFIX
    return table


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def function_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every function that symbols compose to: their values, the symbols' numbers, and products."""
    functions = {tuple(range(len(NEXT))): 0}
    symbols = [functions.setdefault(tuple(column), len(functions)) for column in NEXT.T.tolist()]
    products: dict[tuple[int, int], int] = {}
    done = 0
    while done < len(functions):
        every = list(functions)
        done = len(every)
        for a, first in enumerate(every):
            for b, then in enumerate(every):
                if (a, b) not in products:
                    products[a, b] = functions.setdefault(tuple(then[s] for s in first), len(functions))
    n = len(functions)
    product = np.array([[products[a, b] for b in range(n)] for a in range(n)], np.uint8)
    return np.array(list(functions), np.uint8), np.array(symbols, np.uint8), product


def states_before(symbols: np.ndarray, state: int) -> tuple[np.ndarray, int]:
    """The automaton's state before each symbol, and after the last, from ``state`` on."""
    values, number, product = function_tables()
    n = len(symbols)
    width = max(1, int(n**0.5) // 4)
    rows = -(-n // width)
    padded = np.zeros(rows * width, np.uint8)  # 0 is the identity
    padded[:n] = number[symbols]
    steps = np.ascontiguousarray(padded.reshape(rows, width).T)
    before = np.zeros_like(steps)
    for k in range(1, width):
        before[k] = product[before[k - 1], steps[k - 1]]
    whole = product[before[-1], steps[-1]]
    entry = np.empty(rows, np.uint8)
    for k, f in enumerate(whole.tolist()):
        entry[k] = state
        state = int(values[f, state])
    return values[before, entry[None, :]].T.reshape(-1)[:n], state


def piece_starts(text: str) -> np.ndarray:
    """Whether a piece starts at each position of ``text``."""
    n = len(text)
    points = code_points(text)
    symbols = np.empty(n + 1, np.uint8)
    symbols[-1] = OTHER_SPACE
    for at in range(0, n, BLOCK):
        end = min(n, at + BLOCK)
        symbols[at:end] = symbol_table()[points[at:end]]
    first = np.flatnonzero(points[:-2] == ord("'")) + 1
    pairs = [(points[first] == ord(a)) & (points[first + 1] == ord(b)) for a, b in ("re", "ve", "ll")]
    symbols[first[pairs[0] | pairs[1] | pairs[2]]] = SUFFIX_PAIR
    white = symbols <= OTHER_SPACE
    starts = np.empty(n, bool)
    state = FRESH
    for at in range(0, n, BLOCK):
        end = min(n, at + BLOCK)
        states, state = states_before(symbols[at:end], state)
        here = white[at:end]
        before = np.concatenate(([at > 0 and white[at - 1]], here[:-1]))
        starts[at:end] = np.where(here, ~before | ~white[at + 1 : end + 1], STARTS[states, symbols[at:end]])
    starts[:1] = True
    return starts


def cut_pieces(texts: list[bytes]) -> tuple[pa.Array, list[slice]]:
    """All pieces of ``texts``, scanned together with a line break between them, and each text's part."""
    joined = b"\n".join(texts)
    ends = np.cumsum([len(text) + 1 for text in texts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    byte_at = np.flatnonzero(np.frombuffer(joined, np.int8) >= -64)  # all but continuation bytes
    is_start = np.zeros(len(joined) + 1, bool)
    is_start[byte_at[piece_starts(joined.decode())]] = True
    is_start[starts] = is_start[ends] = True
    cuts = np.flatnonzero(is_start)
    buffers = [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(joined)]
    pieces = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, buffers)
    return pieces, list(map(slice, np.searchsorted(cuts, starts).tolist(), np.searchsorted(cuts, ends).tolist()))


def in_groups(texts: list[bytes], size: int = GROUP_BYTES) -> Iterator[list[bytes]]:
    """``texts`` in runs of about ``size`` bytes; a longer text is a run of its own."""
    group, held = [], 0
    for text in texts:
        if group and held + len(text) > size:
            yield group
            group, held = [], 0
        group.append(text)
        held += len(text)
    if group:
        yield group


class PieceCache(dict):
    """Packed ids of pieces, each encoded once; the oldest half goes when ``limit`` is reached."""

    def __init__(self, encode: Callable[[bytes], list[int]], dtype: str, limit: int = 300_000):
        self.encode, self.dtype, self.limit = encode, dtype, limit

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= self.limit:
            for old in list(islice(self, self.limit // 2)):
                del self[old]
        self[piece] = packed = np.array(self.encode(piece), self.dtype).tobytes()
        return packed

    def encode_texts(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text, packed."""
        for group in in_groups(texts):
            pieces, parts = cut_pieces(group)
            pieces = pieces.dictionary_encode()
            packed = list(map(self.__getitem__, binary_values(pieces.dictionary)))
            at = pieces.indices.to_numpy().tolist()
            for part in parts:
                yield b"".join(map(packed.__getitem__, at[part]))
