"""Convert texts to templates: hashed tokens with typed placeholders for numbers, units, names and pronouns.

A token is a sequence of letters, a number (with its internal punctuation, or spelled out in one or more words), or
a single character of a script written without spaces. Tokenization ignores case, separators and characters outside
the Basic Multilingual Plane.
"""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

WORD, NUMBER, UNIT, NAME, PRONOUN = range(5)

# Spelled-out numbers.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""

# Units of length, mass, volume, time, currency, etc. Matched after a number or unit cue, with an optional plural "s".
UNITS = """
mm cm m km millimeter centimeter meter metre kilometer kilometre inch inches foot feet ft yard mile mph kph
mg g kg gram kilogram ounce oz pound lb ton tonne ml l milliliter liter litre cup pint quart gallon
ms second sec minute min hour hr day week month year cent dollar euro yen rupee usd eur gbp
percent degree radian watt kw volt amp ohm joule newton calorie acre hectare byte kb mb gb tb
"""

# Words that can precede a unit in place of a number: "miles per hour", "how many hours".
UNIT_CUES = "per many"

# Pronouns that may change when a name is substituted.
PRONOUNS = "he him his himself she her hers herself"

# Words that are capitalised at the start of a sentence and must not be classified as names.
SENTENCE_OPENERS = """
a an the this that these those there it its i he she we you they his her our your their my each every all some
what which who whose when where why how if then so and but or as at by for from in of on to with after before
is are was were do does did can could will would should has have find calculate compute solve suppose let given
"""

# Character classes. Classes that differ only in the lowest bit can be part of the same token.
_GAP = 0
_NUMBER_MARK = 1
_LOWER = 2
_UPPER = 3
_DIGIT = 4
_ALONE = 6

_BASE = 0x9E3779B97F4A7C15
_POWERS = np.array(
    [pow(_BASE, exponent + 1, 2**64) for exponent in range(64)], np.uint64
)
_CHUNK_PATTERN = re.compile(r".{1,262144}\S*", re.DOTALL)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return _ALONE
    if category[0] in "LM":
        return _UPPER if category in ("Lu", "Lt") else _LOWER
    return _DIGIT if category == "Nd" else _NUMBER_MARK if character in ".,:/" else _GAP


_CHARACTER_CLASSES = np.array(
    [_classify_character(chr(code_point)) for code_point in range(2**16)], np.uint8
)
_CASEFOLD_TABLE = np.array(
    [ord(chr(code_point).casefold()[0]) for code_point in range(2**16)], np.uint16
)


def _scan_tokens(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's offset, hash and preliminary kind based on character classes alone."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    classes = _CHARACTER_CLASSES.take(code_points, mode="clip")
    is_digit = classes == _DIGIT
    classes[1:-1][
        (classes[1:-1] == _NUMBER_MARK) & is_digit[:-2] & is_digit[2:]
    ] = _DIGIT
    class_groups = classes >> 1
    char_indices = np.flatnonzero(class_groups > 0)
    boundaries = np.flatnonzero(
        ((class_groups != np.roll(class_groups, 1)) | (classes == _ALONE))[char_indices]
    )
    char_offsets = np.arange(len(char_indices)) - np.repeat(
        boundaries, np.diff(boundaries, append=len(char_indices))
    )
    hashes = np.add.reduceat(
        _CASEFOLD_TABLE.take(code_points[char_indices])
        * _POWERS.take(char_offsets & 63),
        boundaries,
    )
    starts = char_indices[boundaries]
    is_title_case = (classes[starts] == _UPPER) & (classes[starts + 1] == _LOWER)
    kinds = (NUMBER * is_digit[starts] + NAME * is_title_case).astype(np.int8)
    return starts - 1, hashes ^ (hashes >> 29), kinds


def _build_lexicon(words: str) -> np.ndarray:
    return np.unique(_scan_tokens(words)[1])


_NUMBER_WORDS, _UNIT_CUES, _SENTENCE_OPENERS = map(
    _build_lexicon, (NUMBER_WORDS, UNIT_CUES, SENTENCE_OPENERS)
)
_UNIT_HASHES = _build_lexicon(" ".join(f"{unit} {unit}s" for unit in UNITS.split()))
_PRONOUN_HASHES = _build_lexicon(PRONOUNS)


def _find_in_lexicon(
    hashes: np.ndarray, candidate_mask: np.ndarray, lexicon: np.ndarray
) -> np.ndarray:
    """Return the positions of the candidate tokens whose hashes are in ``lexicon``."""
    positions = np.flatnonzero(candidate_mask)
    candidate_hashes = hashes[positions]
    return positions[
        lexicon.take(np.searchsorted(lexicon, candidate_hashes), mode="clip")
        == candidate_hashes
    ]


class Tokens(NamedTuple):
    """Concatenated tokens of multiple texts. Text ``i`` occupies the slice ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Tokens":
        texts = [
            unicodedata.normalize("NFKC", text).replace("ß", "ss") + "\n"
            for text in texts
        ]
        scanned_chunks = []
        for chunk in _CHUNK_PATTERN.finditer("".join(texts)):
            starts, hashes, kinds = _scan_tokens(chunk.group())
            scanned_chunks.append((starts + chunk.start(), hashes, kinds))
        starts, hashes, kinds = map(np.concatenate, zip(*scanned_chunks))
        bounds = np.searchsorted(starts, np.cumsum([0, *map(len, texts)]))
        kinds[_find_in_lexicon(hashes, kinds == NAME, _SENTENCE_OPENERS)] = WORD
        kinds[np.isin(hashes, _PRONOUN_HASHES)] = PRONOUN
        number_word_positions = _find_in_lexicon(hashes, kinds != NUMBER, _NUMBER_WORDS)
        kinds[number_word_positions] = NUMBER
        is_unit_candidate = np.append(False, kinds == NUMBER)
        is_unit_candidate[1:] |= np.isin(hashes, _UNIT_CUES)
        is_unit_candidate[bounds] = False
        kinds[_find_in_lexicon(hashes, is_unit_candidate[:-1], _UNIT_HASHES)] = UNIT
        merge_positions = np.setdiff1d(
            number_word_positions[1:][np.diff(number_word_positions) == 1], bounds
        )
        return cls(hashes, kinds, bounds)._joined(merge_positions)

    def _joined(self, merge_positions: np.ndarray) -> "Tokens":
        """Merge each token at ``merge_positions`` into the preceding token."""
        if not len(merge_positions):
            return self
        positions = np.arange(len(self.hashes))
        starts = np.delete(positions, merge_positions)
        offsets = positions - np.repeat(starts, np.diff(starts, append=len(positions)))
        weighted = np.where(
            offsets > 0, self.hashes * _POWERS.take(offsets & 63), self.hashes
        )
        return Tokens(
            np.add.reduceat(weighted, starts),
            self.kinds[starts],
            np.searchsorted(starts, self.bounds),
        )

    def windows(self, window_size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sliding-window template hashes and a mask of the tokens that count as words.

        Windows may cross text boundaries. Name detection relies on capitalisation, which is lost in all-lowercase
        or all-uppercase copies, so three variants are yielded: with placeholders for numbers, units and pronouns;
        with placeholders for names as well; and with no placeholders.
        """
        num_windows = max(len(self.hashes) - window_size + 1, 0)
        for is_literal in (
            (self.kinds == WORD) | (self.kinds == NAME),
            self.kinds == WORD,
            np.ones_like(self.kinds, bool),
        ):
            symbols = np.where(is_literal, self.hashes, self.kinds.astype(np.uint64))
            template_hashes = np.zeros(num_windows, np.uint64)
            for offset in range(window_size):
                template_hashes += symbols[offset : offset + num_windows]
                template_hashes *= np.uint64(_BASE)
            yield template_hashes, is_literal | (self.kinds == PRONOUN)
