"""Lexicon and regex labelling functions that cast noisy votes on whether a text is toxic."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablemill.llm.documents import iter_batch_slices

# Common abusive words: English by category, plus German, French and Spanish.
LEXICONS = {
    "stupidity": """cretin dimwit dumb fool halfwit idiot idiotic idiots imbecile moron morons
        stupid""",
    "contempt": "clown clowns coward creep freak hypocrite jerk liar loser losers pathetic useless",
    "disgust": """disgusting filth garbage repulsive scum scumbag subhuman trash vermin vile
        worthless""",
    "profanity": "asshole bastard bitch bullshit crap dickhead fuck fucking prick shit wanker",
    "german": "abschaum arschloch depp drecksack dummkopf scheiße trottel versager vollidiot",
    "french": "abruti connard connasse crétin enfoiré imbécile merde ordure salaud",
    "spanish": "asqueroso cabrón escoria estúpido gilipollas idiota imbécil mierda pendejo",
}

# RE2 patterns for abuse that single-word lookups cannot detect.
PATTERNS = {
    "name_calling": (
        r"(?i)\byou(?: are|['’]re) (?:such an?|nothing but|a (?:complete|total|waste))\b"
    ),
    "threat": r"(?i)\b(?:i|we)(?:['’]ll| will|['’]m going to) (?:beat|destroy|hurt|kill) you\b",
    "death_wish": r"(?i)\b(?:kill yourself|go die|hope you die|deserves? to die|drop dead)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|nobody likes you|i hate you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[*$]{2}hole)",
    "shouting": r"\b[A-Z]{3,} [A-Z]{2,} [A-Z]{3,}!",
}

# Thresholds on total hits across all lexicons: (minimum hits, minimum hits per word).
POOLED_THRESHOLDS = {
    "any_hit": (1, 0.0),
    "repeated_hits": (2, 0.0),
    "many_hits": (4, 0.001),
    "frequent_hits": (2, 0.003),
    "dense_hits": (2, 0.01),
}

LABELLING_FUNCTIONS = (*LEXICONS, "mined_stems", *PATTERNS, *POOLED_THRESHOLDS)
STEM_LENGTHS = range(3, 9)

_BATCH_BYTES = 2**22
_PUNCTUATION_TO_SPACE = np.array(
    [b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)], np.uint8
)
_UNICODE_PUNCTUATION_PATTERN = "[¡¿«»‘’“”„…–—]"


@dataclass(frozen=True)
class Words:
    """Lowercased, dictionary-encoded tokens for a batch of texts.

    ``distinct`` is the vocabulary. For each token, ``word`` holds its vocabulary index and ``text``
    holds the index of its source text.
    """

    texts: pa.Array
    distinct: pa.Array
    word: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        lowercased = pc.utf8_lower(
            pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION_PATTERN, " ")
        )
        validity, offsets, data = lowercased.buffers()
        normalized_data = pa.py_buffer(
            _PUNCTUATION_TO_SPACE[np.frombuffer(data or b"", np.uint8)]
        )
        normalized = pa.Array.from_buffers(
            lowercased.type, len(lowercased), [validity, offsets, normalized_data]
        )
        token_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(normalized))
        encoded = token_lists.flatten().dictionary_encode()
        text_indices = token_lists.value_parent_indices().to_numpy()
        return cls(texts, encoded.dictionary, encoded.indices.to_numpy(), text_indices)

    @classmethod
    def in_parts(cls, texts: pa.Array) -> Iterator[tuple[slice, "Words"]]:
        """Tokenize a batch in chunks of a few megabytes, yielding each row slice and its words."""
        return (
            (row_slice, cls.of(texts[row_slice]))
            for row_slice in iter_batch_slices(texts, _BATCH_BYTES)
        )

    def count(self, vocab_mask: np.ndarray | None = None) -> np.ndarray:
        """Count the words in each text, optionally only those selected by ``vocab_mask``."""
        text_indices = (
            self.text if vocab_mask is None else self.text[vocab_mask[self.word]]
        )
        return np.bincount(text_indices, minlength=len(self.texts))

    def stems(self, length: int) -> pa.Array:
        """Truncate each vocabulary word to ``length``. Shorter words get a trailing space."""
        terminated_words = pc.binary_join_element_wise(self.distinct, " ", "")
        return pc.utf8_slice_codeunits(terminated_words, 0, length)


@dataclass(frozen=True)
class Evidence:
    """Per-text word counts (``words``), ``hits`` per lexicon and regex ``matches``."""

    words: np.ndarray
    hits: np.ndarray
    matches: np.ndarray

    @classmethod
    def of(cls, words: Words, mined_stems: Sequence[str]) -> "Evidence":
        lexicon_masks = [
            _is_in(words.distinct, lexicon.split()) for lexicon in LEXICONS.values()
        ]
        stem_mask = np.zeros(len(words.distinct), bool)
        for length in set(map(len, mined_stems)):
            stem_mask |= _is_in(words.stems(length), mined_stems)
        hits = [
            words.count(mask)
            for mask in (*lexicon_masks, stem_mask & ~np.any(lexicon_masks, axis=0))
        ]
        matches = [
            pc.match_substring_regex(words.texts, pattern)
            for pattern in PATTERNS.values()
        ]
        return cls(words.count(), np.column_stack(hits), np.column_stack(matches))

    def votes(self) -> np.ndarray:
        """Return a boolean matrix of texts by ``LABELLING_FUNCTIONS``, where true means toxic."""
        total_hits = self.hits.sum(axis=1)
        pooled_votes = [
            total_hits >= np.maximum(min_hits, min_rate * self.words)
            for min_hits, min_rate in POOLED_THRESHOLDS.values()
        ]
        return np.column_stack([self.hits > 0, self.matches, *pooled_votes])


def _is_in(values: pa.Array, value_set: Sequence[str]) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set, values.type)).to_numpy(
        zero_copy_only=False
    )
