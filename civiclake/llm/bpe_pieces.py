"""Vectorized pre-tokenization: split a batch of texts into pieces that byte-level BPE encodes independently.

A piece is an English contraction; a run of letters, digits or other non-whitespace characters with an optional
leading space; or a run of whitespace, excluding its last character when followed by non-whitespace.
"""

import re
import sys
from collections.abc import Iterable

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from civiclake.llm.arrays import run_start_mask, concat_ranges
from civiclake.llm.texts import Texts

_UNKNOWN, _LETTER, _DIGIT, _OTHER, _SPACE = range(5)
_CONTRACTIONS = (b"s", b"t", b"m", b"d", b"re", b"ve", b"ll")


class PreTokenizer:
    """Splits texts into pieces. Each token in `specials` is its own piece and terminates the preceding text."""

    def __init__(self, specials: Iterable[bytes]):
        self._specials = re.compile(
            b"|".join(map(re.escape, sorted(specials, key=len, reverse=True)))
            or b"(?!)"
        )
        self._probe = ByteLevel(add_prefix_space=False)
        self._kinds = np.zeros(sys.maxunicode + 1, np.uint8)
        self._kinds[0xD800:0xE000] = _OTHER
        self._ascii_kinds = bytes(
            self._kind(byte) if byte < 0x80 else _OTHER for byte in range(256)
        )

    def cuts(self, texts: Texts) -> np.ndarray:
        """Return the start offset of each piece, followed by the end offset of the last."""
        data = texts.data
        char_classes = self._byte_kinds(texts)
        text_spans = zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())
        special_spans = [
            match.span()
            for start, end in text_spans
            for match in self._specials.finditer(data, start, end)
        ]
        special_starts, special_ends = (
            np.array(special_spans, np.int64).reshape(-1, 2).T
        )
        is_segment_end = np.zeros(len(data) + 1, bool)
        is_segment_end[texts.offsets] = is_segment_end[special_starts] = is_segment_end[
            special_ends
        ] = True

        is_boundary = is_segment_end | np.append(run_start_mask(char_classes), True)
        is_space = char_classes == _SPACE
        last_spaces = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_segment_end[1:-1]
        )
        is_boundary[last_spaces + 1] = data[last_spaces] != ord(" ")
        while (is_continuation_byte := data[last_spaces] & 0xC0 == 0x80).any():
            last_spaces -= is_continuation_byte
        is_boundary[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            starts = apostrophes
            for offset, byte in enumerate(suffix, start=1):
                starts = starts[~is_segment_end[starts + offset]]
                starts = starts[data[starts + offset] == byte]
            is_boundary[starts + 1], is_boundary[starts + 1 + len(suffix)] = False, True
        is_boundary[
            concat_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        return np.flatnonzero(is_boundary)

    def _byte_kinds(self, texts: Texts) -> np.ndarray:
        """Map each byte to the class of the character it belongs to."""
        char_classes = texts.translated(self._ascii_kinds).copy()
        non_ascii = np.flatnonzero(texts.data >= 0x80)
        # Each invalid UTF-8 byte decodes to a lone surrogate.
        characters = texts.data[non_ascii].tobytes().decode(errors="surrogateescape")
        code_points = np.frombuffer(
            characters.encode("utf-32-le", errors="surrogatepass"), np.uint32
        )
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNKNOWN]
        ).tolist():
            self._kinds[code_point] = self._kind(code_point)
        byte_lengths = np.where(
            code_points >> 11 == 0xD800 >> 11,
            1,
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        char_classes[non_ascii] = np.repeat(self._kinds[code_points], byte_lengths)
        return char_classes

    def _kind(self, code_point: int) -> int:
        """Classify a code point with the reference `tokenizers` library, since Unicode versions disagree on letters."""
        for char_class, example in ((_LETTER, "a"), (_DIGIT, "1"), (_OTHER, "!")):
            if len(self._probe.pre_tokenize_str(example + chr(code_point))) == 1:
                return char_class
        return _SPACE
