"""Language-agnostic document features for distinguishing prose from low-quality text."""

import math
import operator
import unicodedata
import zlib
from collections import Counter
from itertools import batched

import numpy as np

FEATURE_NAMES = (
    "log_chars",
    "log_words",
    "letter_share",
    "capital_share",
    "digit_share",
    "space_share",
    "sentence_mark_share",
    "symbol_share",
    "control_share",
    "compression_ratio",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "plain_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_triple_share",
    "stutter_share",
    "local_variety",
    "log_words_per_line",
    "distinct_line_share",
    "distinct_line_char_share",
    "finished_line_share",
)

# The type-token ratio falls with text length; computing it over fixed windows avoids that bias.
_WINDOW_WORDS = 32

_SENTENCE_TERMINATORS = tuple(".?\"'”»。？")
_SENTENCE_PUNCTUATION = frozenset(".,;:?'\"()-’“”«»¿。，、？")
_LETTER, _CAPITAL, _DIGIT, _SPACE, _SENTENCE_MARK, _SYMBOL, _CONTROL = range(7)


def character_classes() -> np.ndarray:
    """Build a class lookup table for BMP code points, with a final entry for all higher ones."""

    def classify_char(character: str) -> int:
        if character.isspace():
            return _SPACE
        if character in _SENTENCE_PUNCTUATION:
            return _SENTENCE_MARK
        if character.isupper():
            return _CAPITAL
        category_to_class = {"L": _LETTER, "M": _LETTER, "N": _DIGIT, "C": _CONTROL}
        return category_to_class.get(unicodedata.category(character)[0], _SYMBOL)

    return np.array(
        [*(classify_char(chr(code_point)) for code_point in range(2**16)), _SYMBOL],
        np.uint8,
    )


def extract_text_features(text: str, char_classes: np.ndarray) -> tuple[float, ...]:
    """Return a text's features in ``FEATURE_NAMES`` order. Undefined ratios default to 0."""
    words = text.split()
    log_sizes = math.log1p(len(text)), math.log1p(len(words))
    return (
        *log_sizes,
        *_character_features(text, char_classes),
        *_word_features(words),
        *_line_features(text, len(words)),
    )


def _character_features(text: str, char_classes: np.ndarray) -> tuple[float, ...]:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    non_upper, upper, *other_counts = np.bincount(
        char_classes.take(code_points, mode="clip"), minlength=7
    ).tolist()
    encoded = text.encode()
    return (
        _safe_ratio(non_upper + upper, len(text)),
        _safe_ratio(upper, non_upper + upper),
        *(_safe_ratio(count, len(text)) for count in other_counts),
        _safe_ratio(len(zlib.compress(encoded, 1)), len(encoded)),
    )


def _word_features(words: list[str]) -> tuple[float, ...]:
    word_counts = Counter(words)
    counts = np.fromiter(word_counts.values(), np.int64, len(word_counts))
    lengths = np.fromiter(map(len, word_counts), np.int64, len(word_counts))
    is_alpha = np.fromiter(map(str.isalpha, word_counts), bool, len(word_counts))
    word_metrics = (lengths, is_alpha & (lengths <= 3), lengths > 20, is_alpha)
    return (
        *(_safe_ratio(counts @ values, len(words)) for values in word_metrics),
        _safe_ratio(len(word_counts), len(words)),
        _safe_ratio(counts.max(initial=0), len(words)),
        _safe_ratio(len(set(zip(words, words[1:], words[2:]))), len(words) - 2),
        _safe_ratio(sum(map(operator.eq, words, words[1:])), len(words) - 1),
        _safe_ratio(sum(map(len, map(set, batched(words, _WINDOW_WORDS)))), len(words)),
    )


def _line_features(text: str, word_count: int) -> tuple[float, ...]:
    lines = [stripped for line in text.splitlines() if (stripped := line.strip())]
    distinct_lines = set(lines)
    return (
        math.log1p(_safe_ratio(word_count, len(lines))),
        _safe_ratio(len(distinct_lines), len(lines)),
        _safe_ratio(sum(map(len, distinct_lines)), sum(map(len, lines))),
        _safe_ratio(
            sum(line.endswith(_SENTENCE_TERMINATORS) for line in lines), len(lines)
        ),
    )


def _safe_ratio(numerator: float, denominator: int) -> float:
    return numerator / denominator if denominator > 0 else 0.0
