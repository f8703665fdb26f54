"""Vectorized extraction of dense toxicity features from batches of texts."""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cratecast.llm.batches import from_buffers, run_boundaries, split_words, to_buffers

# Common insults in English, German, French and Spanish. The lexicon learned from labels extends this list.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumb fool idiot imbecile jerk loser moron pathetic scum stupid "
    "trash worthless abschaum arschloch depp dummkopf trottel abruti connard crétin imbécile ordure salaud "
    "escoria estúpido gilipollas idiota imbécil"
).split()
# Second-person words in the same languages.
SECOND_PERSON_PRONOUNS = "you your yours yourself youre u ur du dich dir dein deine tu toi vous votre tú usted eres".split()
# Maps leetspeak characters, which are used to evade filters, back to letters.
LEETSPEAK_TRANSLATION = str.maketrans("013457@$!", "oieastasi")
# Punctuation that separates words like a space, and punctuation that is only stripped from the ends of words.
SEPARATOR_PUNCTUATION = b',;:()[]{}"/?|'
STRIPPED_PUNCTUATION = string.punctuation + "«»“”‘’¿¡…"

# A word's terms are the whole word and its prefixes, which act as stems to match inflections and compounds.
WHOLE_WORD, STEM_LENGTHS = 0, (4, 5, 6, 7)
# A term's strength is the Wilson lower bound, at this z-score, on the toxic fraction of the texts that contain it.
WILSON_Z_SCORE = 2.0
STRENGTH_TIERS = (0.3, 0.45, 0.6, 0.75)
PROXIMITY_WORDS = 5

LEXICON_FEATURES = ("strength", *(f"density_{tier}" for tier in STRENGTH_TIERS))
FEATURE_NAMES = (
    *(f"{kind}_{name}" for kind in ("word", "stem") for name in LEXICON_FEATURES),
    *(
        "second_person",
        "aimed_insults",
        "capitals",
        "obfuscation",
        "punctuation",
        "log_words",
    ),
)


def wilson_lower_bound(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Return the Wilson lower bound on the toxic fraction of the texts containing a term. Also accepts Spark columns."""
    total = toxic + clean + 1e-9
    z_squared = WILSON_Z_SCORE**2
    return (
        toxic
        + z_squared / 2
        - WILSON_Z_SCORE * (toxic * clean / total + z_squared / 4) ** 0.5
    ) / (total + z_squared)


@dataclass(frozen=True)
class Lexicon:
    """Terms with their stem `lengths` and their document frequencies in toxic and clean training texts.

    A stem's counts are summed over its words, so a few texts with many of its forms can put it in the lexicon.
    """

    terms: pa.Array
    lengths: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray

    def entries(self, words: pa.Array, stem_length: int) -> np.ndarray:
        """Return the lexicon index of each word's term for `stem_length`, or -1 if it is not found."""
        terms = (
            words
            if stem_length == WHOLE_WORD
            else pc.utf8_slice_codeunits(words, 0, stem_length)
        )
        indices = np.flatnonzero(self.lengths == stem_length)
        return np.append(indices, -1)[
            pc.index_in(terms, self.terms.take(indices)).fill_null(-1).to_numpy()
        ]


class TokenizedTexts:
    """Non-null texts split into words and dictionary-encoded, so that each distinct word is processed only once."""

    def __init__(self, texts: pa.Array) -> None:
        self.size = len(texts)
        data, offsets = to_buffers(texts)
        content = data.tobytes()
        is_punctuation = np.frombuffer(
            content.translate(
                bytes(chr(byte) in string.punctuation for byte in range(256))
            ),
            bool,
        )
        self._punctuation = np.diff(
            np.searchsorted(np.flatnonzero(is_punctuation), offsets)
        ) / np.maximum(np.diff(offsets), 1)
        space_delimited = np.frombuffer(
            content.translate(
                bytes.maketrans(
                    SEPARATOR_PUNCTUATION, b" " * len(SEPARATOR_PUNCTUATION)
                )
            ),
            np.uint8,
        )
        self._written, self._codes, self._rows = split_words(
            from_buffers(space_delimited, offsets).view(pa.string())
        )

        stripped = pc.utf8_lower(pc.utf8_trim(self._written, STRIPPED_PUNCTUATION))
        has_non_alpha = pc.and_not(
            pc.greater(pc.binary_length(stripped), 1), pc.utf8_is_alpha(stripped)
        )
        deobfuscated = pa.array(
            map(_deobfuscate, stripped.filter(has_non_alpha).to_pylist()), pa.string()
        )
        normalized = pc.replace_with_mask(stripped, has_non_alpha, deobfuscated)
        self._obfuscated = pc.not_equal(normalized, stripped)
        dict_encoded = normalized.dictionary_encode()
        self._spellings, self._words = (
            dict_encoded.dictionary,
            dict_encoded.indices.to_numpy().astype(np.int64)[self._codes],
        )

    def word_counts(self, labels: np.ndarray) -> pa.RecordBatch:
        """Return each `word` with the number of `toxic` and `clean` texts that contain it."""
        pairs = np.sort(self._words * self.size + self._rows)
        word_ids, row_ids = np.divmod(pairs[run_boundaries(pairs)[:-1]], self.size)
        counts = np.bincount(
            2 * word_ids + labels[row_ids], minlength=2 * len(self._spellings)
        )
        return pa.record_batch(
            {"word": self._spellings, "toxic": counts[1::2], "clean": counts[::2]}
        )

    def features(
        self, lexicon: Lexicon, labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return one row of FEATURE_NAMES values per text. Pass `labels` for the texts the lexicon was built from."""
        term_indices = np.array(
            [
                lexicon.entries(self._spellings, length)
                for length in (WHOLE_WORD, *STEM_LENGTHS)
            ]
        )
        is_insult = self._flags(pc.is_in(self._spellings, pa.array(INSULTS)))
        match_indices = np.flatnonzero(
            (is_insult | (term_indices >= 0).any(axis=0))[self._words]
        )
        row_ids = self._rows[match_indices]
        word_ids = self._words[match_indices]
        term_strengths = np.array(
            [
                _leave_one_out_strengths(lexicon, indices, row_ids, word_ids, labels)
                for indices in term_indices[:, word_ids]
            ]
        )
        term_strengths[:, is_insult[word_ids]] = 1
        num_words = np.maximum(self._count(self._rows), 1)

        columns = []
        for strengths in (term_strengths[0], term_strengths.max(axis=0)):
            max_strength = np.zeros(self.size)
            np.maximum.at(max_strength, row_ids, strengths)
            columns += [
                max_strength,
                *(
                    self._count(row_ids[strengths >= tier]) / num_words
                    for tier in STRENGTH_TIERS
                ),
            ]

        pronoun_indices = np.flatnonzero(
            self._flags(pc.is_in(self._spellings, pa.array(SECOND_PERSON_PRONOUNS)))[
                self._words
            ]
        )
        # Pad the positions between texts so that a proximity window never crosses a text boundary.
        pronoun_positions, match_positions = (
            indices + PROXIMITY_WORDS * self._rows[indices]
            for indices in (pronoun_indices, match_indices)
        )
        window_bounds = np.searchsorted(
            pronoun_positions,
            [match_positions - PROXIMITY_WORDS, match_positions + PROXIMITY_WORDS + 1],
        )
        is_targeted = (window_bounds[0] < window_bounds[1]) & (
            term_strengths[0] >= STRENGTH_TIERS[1]
        )
        columns += [
            self._count(self._rows[pronoun_indices]) / num_words,
            self._count(row_ids[is_targeted]) / num_words,
        ]
        for mask in (pc.utf8_is_upper(self._written), self._obfuscated):
            columns.append(
                self._count(self._rows[self._flags(mask)[self._codes]]) / num_words
            )
        return np.column_stack([*columns, self._punctuation, np.log(num_words)])

    def _count(self, row_ids: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids, minlength=self.size)

    @staticmethod
    def _flags(condition: pa.BooleanArray) -> np.ndarray:
        return condition.to_numpy(zero_copy_only=False)


def _leave_one_out_strengths(
    lexicon: Lexicon,
    term_indices: np.ndarray,
    row_ids: np.ndarray,
    word_ids: np.ndarray,
    labels: np.ndarray | None,
) -> np.ndarray:
    """Return the strength of each matched term, excluding a training text's own contribution to the counts."""
    toxic, clean = (
        np.append(counts, 0)[term_indices] for counts in (lexicon.toxic, lexicon.clean)
    )
    if labels is not None:
        _, first_occurrences = np.unique(row_ids << 32 | word_ids, return_index=True)
        _, text_term_ids = np.unique(
            row_ids << 32 | term_indices + 1, return_inverse=True
        )
        own_counts = np.bincount(text_term_ids[first_occurrences])[text_term_ids] * (
            term_indices >= 0
        )
        toxic = toxic - own_counts * labels[row_ids]
        clean = clean - own_counts * (1 - labels[row_ids])
    strengths = wilson_lower_bound(toxic, clean)
    return np.where(strengths >= STRENGTH_TIERS[0], strengths, 0)


def _deobfuscate(word: str) -> str:
    """Decode leetspeak and drop non-letters, e.g. "1d.i0t" to "idiot". Words without letters are left unchanged."""
    return (
        re.sub(r"[\W\d_]+", "", word.translate(LEETSPEAK_TRANSLATION))
        if any(map(str.isalpha, word))
        else word
    )
