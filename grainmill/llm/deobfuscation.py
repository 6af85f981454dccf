"""Text deobfuscation with a noisy-channel model.

Text can be obfuscated by substituting lookalike characters, inserting separators or repeating letters. Each
potentially obfuscated character has several candidate decodings, each with a cost, and Viterbi decoding selects
the lowest-cost sequence under a character trigram model of the corpus. All paths converge after two unambiguous
characters, so decoding each ambiguous span independently gives the exact result for the whole text.
"""

import math
import string
import unicodedata
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmill.llm.counting import count_features
from grainmill.llm.texts import apply_text_udf

# Maps each lookalike character to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "€": "e",
    "*": "aeiou",
}
# Separator characters that can be inserted between letters.
FILLERS = ".-_*~/\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"

# Channel costs in nats, relative to leaving a character unchanged. Double letters are usually legitimate, while
# longer runs rarely are. A separator between spaced-out letters is more likely padding than a word boundary.
SWAP_COST = 2.5
FILLER_COST = 4.0
DOUBLING_COST = 6.0
STRETCHING_COST = 1.0
SPACING_COST = -2.5
MAX_CACHE_SIZE = 200_000

# Model alphabet: three character classes, a-z, and hash buckets shared by all other letters.
_SPACE = 0
_DIGIT = 1
_SIGN = 2
_LETTER = 3
_N_SYMBOLS = 64
# Per-character edit codes: a deletion type (an index into `_DROP_COSTS`), plus `_SWAPPABLE` if substitutable.
_FIXED, _FILLER, _DOUBLING, _STRETCHING, _SPACING, _SWAPPABLE = range(6)
_DROP_COSTS = (math.inf, FILLER_COST, DOUBLING_COST, STRETCHING_COST, SPACING_COST)


def _symbol(character: str) -> int:
    if character in string.ascii_lowercase:
        return _LETTER + ord(character) - ord("a")
    if unicodedata.category(character)[0] in "LM":
        return _LETTER + 26 + ord(character) % (_N_SYMBOLS - _LETTER - 26)
    return _SPACE if character.isspace() else _DIGIT if character.isdigit() else _SIGN


def _build_lookup_table(describe: Callable[[str], int]) -> np.ndarray:
    """Precompute `describe` for all 16-bit code points. Lookups clip higher ones to the last, a generic symbol."""
    return np.array(
        [describe(chr(code_point)) for code_point in range(1 << 16)], np.uint8
    )


_SYMBOLS, _IS_LOOKALIKE, _IS_FILLER = map(
    _build_lookup_table, (_symbol, LOOKALIKES.__contains__, FILLERS.__contains__)
)


def _pad_and_encode(text: bytes) -> tuple[str, np.ndarray]:
    padded = f"  {text.decode(errors='replace').lower()}  "
    return padded, np.frombuffer(padded.encode("utf-32-le"), np.int32)


def _trigrams(text: bytes) -> tuple[np.ndarray, int]:
    symbols = _SYMBOLS.take(_pad_and_encode(text)[1], mode="clip").astype(np.int32)
    return (symbols[:-2] * _N_SYMBOLS + symbols[1:-1]) * _N_SYMBOLS + symbols[2:], 1


def _before(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[:1], values[:-1]])


def _shift_left(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[1:], values[-1:]])


def _build_lattice(code_points: np.ndarray) -> np.ndarray:
    """Return an edit code per character of a padded text. Runs with no letters, such as numbers, allow no edits."""
    is_letter = _SYMBOLS.take(code_points, mode="clip") >= _LETTER
    is_lookalike, is_filler = (
        table.take(code_points, mode="clip").view(bool)
        for table in (_IS_LOOKALIKE, _IS_FILLER)
    )
    is_glyph = is_letter | is_lookalike & ~is_filler
    is_isolated = is_glyph & ~_before(is_glyph) & ~_shift_left(is_glyph)
    is_separator = (
        (is_filler | (code_points == ord(" ")))
        & _before(is_isolated)
        & _shift_left(is_isolated)
    )
    is_repeated = is_glyph & (code_points == _before(code_points))
    is_spacing = is_separator & (
        _before(_before(is_separator)) | _shift_left(_shift_left(is_separator))
    )

    edit_codes = np.zeros(len(code_points), np.uint8)
    edit_codes[is_filler & _before(is_glyph) & _shift_left(is_glyph)] = _FILLER
    edit_codes[is_repeated] = _DOUBLING
    edit_codes[
        is_repeated & is_letter & (_before(is_repeated) | _shift_left(is_repeated))
    ] = _STRETCHING
    edit_codes[is_spacing] = _SPACING
    edit_codes[is_lookalike] += _SWAPPABLE

    is_symbol = is_lookalike | is_filler | is_spacing
    starts = np.flatnonzero(is_symbol & ~_before(is_symbol))
    ends = np.flatnonzero(is_symbol & ~_shift_left(is_symbol))
    edit_codes[is_symbol] *= np.repeat(
        is_letter[starts - 1] | is_letter[ends + 1], ends + 1 - starts
    )
    return edit_codes


class Deobfuscator:
    """Viterbi decoder built from trigram counts. Caches decoded spans because they recur frequently."""

    def __init__(self, counts: np.ndarray):
        counts = counts.reshape((_N_SYMBOLS,) * 3)
        probabilities = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
        for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
            estimate = (ngram_counts + probabilities) / (
                ngram_counts.sum(axis=-1, keepdims=True) + 1
            )
            probabilities = 0.99 * estimate + 0.01 * probabilities
        self.surprisals = -np.log(probabilities).astype(np.float32).ravel()
        self._decoded: dict[tuple[str, bytes], str] = {}

    @classmethod
    def fit(cls, documents: DataFrame) -> "Deobfuscator":
        """Fit the model by counting character trigrams in the full `text` of every row."""
        return cls(count_features(documents, F.lit(0), _trigrams, (1, _N_SYMBOLS**3)))

    def restore(self, text: bytes) -> str:
        """Return the most likely deobfuscated text, in lowercase."""
        padded, code_points = _pad_and_encode(text)
        lattice = _build_lattice(code_points)
        ambiguous_indices = np.flatnonzero(lattice != _FIXED)
        edit_codes = lattice.tobytes()
        starts = ambiguous_indices[np.diff(ambiguous_indices, prepend=-3) > 2]
        ends = (
            ambiguous_indices[
                np.diff(ambiguous_indices, append=len(code_points) + 3) > 2
            ]
            + 1
        )
        parts, prev_end = [], 2
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            cache_key = padded[start - 2 : end + 2], edit_codes[start : end + 2]
            if cache_key not in self._decoded:
                if len(self._decoded) >= MAX_CACHE_SIZE:
                    self._decoded.clear()
                self._decoded[cache_key] = self._viterbi(*cache_key)[:-2]
            parts += padded[prev_end:start], self._decoded[cache_key]
            prev_end = end
        return "".join(parts) + padded[prev_end:-2]

    def _viterbi(self, span: str, edit_codes: bytes) -> str:
        """Return the lowest-cost decoding of `span[2:]`. Each state encodes the last two decoded symbols."""
        get_surprisal = self.surprisals.item
        get_symbol = _SYMBOLS.item
        n_states = _N_SYMBOLS**2
        first, second, *symbols = (
            get_symbol(min(ord(character), 0xFFFF)) for character in span
        )
        paths = {first * _N_SYMBOLS + second: (0.0, None)}
        for character, observed_symbol, edit_code in zip(
            span[2:], symbols, edit_codes, strict=True
        ):
            can_substitute, drop_type = divmod(edit_code, _SWAPPABLE)
            candidates = [(character, observed_symbol, 0.0)]
            if can_substitute:
                candidates += [
                    (letter, get_symbol(ord(letter)), SWAP_COST)
                    for letter in LOOKALIKES[character]
                ]
            next_paths = {
                state: (cost + _DROP_COSTS[drop_type], backpointer)
                for state, (cost, backpointer) in paths.items()
                if drop_type
            }
            for state, (cost, backpointer) in paths.items():
                for candidate, symbol, channel_cost in candidates:
                    trigram = state * _N_SYMBOLS + symbol
                    total_cost = cost + channel_cost + get_surprisal(trigram)
                    next_state = trigram % n_states
                    if (
                        next_state not in next_paths
                        or total_cost < next_paths[next_state][0]
                    ):
                        next_paths[next_state] = total_cost, (candidate, backpointer)
            paths = next_paths

        _, backpointer = min(paths.values(), key=lambda path: path[0])
        reversed_chars = []
        while backpointer:
            candidate, backpointer = backpointer
            reversed_chars.append(candidate)
        return "".join(reversed(reversed_chars))


def deobfuscate_text(deobfuscator: Deobfuscator, text: Column | str = "text") -> Column:
    """Return a column with the most likely deobfuscated text, in lowercase. Nulls become empty strings."""
    return apply_text_udf(deobfuscator.restore, "string", text)
