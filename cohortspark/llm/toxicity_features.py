"""Dense text features for toxicity: lexicon matches, second-person use, emphasis, obfuscation."""

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortspark.llm.arrays import (
    distinct,
    flatten_bytes,
    lengths_to_segment_ids,
    run_offsets,
)

FEATURE_NAMES = (
    "seed_density",
    "lexicon_density",
    "weighted_density",
    "strong_density",
    "lexicon_mass",
    "strongest_term",
    "second_person_rate",
    "second_person_proximity",
    "addressed_density",
    "capital_rate",
    "shouting_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
)

# Common English insults and profanity. Other terms come from the lexicon learned from labels.
SEED_WORDS = """
    asshole bastard bitch crap cretin damn disgusting dumb fool fuck fucking hate idiot idiots
    imbecile jerk loser moron pathetic scum shit stupid ugly worthless
""".split()

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_WORDS = """
    you your yours yourself you're u ur  du dich dir dein deine euch
    tu toi ton ta vous votre  tú usted ustedes vosotros
""".split()

# Prefixes of these lengths also count as terms, so unseen forms of a known stem are recognised.
STEM_LENGTHS = range(3, 8)

STRONG_WEIGHT_THRESHOLD = 0.75
SECOND_PERSON_WINDOW = 5

_OUTER_PUNCTUATION = (
    string.punctuation.translate(str.maketrans("", "", "@$")) + "¡¿«»„“”‘’…"
)
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_*")
_OBFUSCATION_PATTERN = "|".join(
    [r"\pL[0-9@$!*]+\pL", r"^[0-9@$]\pL{3}", r"^(\pL[._-]){2}"]
    + [letter * 3 for letter in string.ascii_lowercase]
)
_BYTE_CLASSES = {
    "capital_rate": string.ascii_uppercase,
    "exclamation_rate": "!?",
    "punctuation_rate": string.punctuation,
}


class Lexicon(NamedTuple):
    """Learned words and stems. ``weights`` has a row per term and a column per version.

    Stems are marked with a trailing space. A weight of 0 excludes the term from that version.
    """

    terms: pa.Array
    weights: np.ndarray


class _TokenisedTexts:
    """A batch of texts tokenised on whitespace. Each distinct token is normalised only once."""

    def __init__(self, strings: pa.Array):
        token_lists = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(strings.cast(pa.string()))
        )
        # A blank text yields one empty token, which avoids division by zero in the rates.
        self.counts = token_lists.value_lengths().to_numpy()
        self.text_of = lengths_to_segment_ids(self.counts)
        self.spellings, self.spelling_of = distinct(token_lists.flatten())
        trimmed = pc.utf8_trim(pc.utf8_lower(self.spellings), _OUTER_PUNCTUATION)
        self.obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATION_PATTERN)
        deobfuscated = [
            _deobfuscate(word) for word in trimmed.filter(self.obfuscated).to_pylist()
        ]
        self.plain = pc.replace_with_mask(
            trimmed, self.obfuscated, pa.array(deobfuscated, pa.string())
        )

    def terms(self) -> list[pa.Array]:
        """Return the distinct tokens' normalised forms, followed by one array per stem length."""
        stems = [
            pc.utf8_slice_codeunits(self.plain, 0, length) for length in STEM_LENGTHS
        ]
        return [
            self.plain,
            *(pc.binary_join_element_wise(stem, "", " ") for stem in stems),
        ]

    def positions(self, spelling_mask: pa.Array | np.ndarray) -> np.ndarray:
        """Return the positions of the tokens whose spelling is selected by ``spelling_mask``."""
        return np.flatnonzero(np.asarray(spelling_mask)[self.spelling_of])

    def total(
        self, positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(self.text_of[positions], weights, len(self.counts))

    def rate(
        self, positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return self.total(positions, weights) / self.counts

    def highest(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(self.counts))
        np.maximum.at(result, self.text_of[positions], values)
        return result


def count_document_frequencies(
    strings: pa.Array, groups: np.ndarray, n_groups: int
) -> pa.RecordBatch:
    """Return each ``term`` with its document frequency per group in ``counts``."""
    tokens, batches = _TokenisedTexts(strings), []
    text_ids, spelling_ids = _distinct_pairs(tokens.text_of, tokens.spelling_of)
    # A short word yields the same stem at several lengths, so count it only at the shortest.
    min_lengths = [0, 0, *(length + 1 for length in STEM_LENGTHS[1:])]
    for (terms, term_ids), min_length in zip(
        map(distinct, tokens.terms()), min_lengths
    ):
        pair_text_ids, pair_term_ids = _distinct_pairs(text_ids, term_ids[spelling_ids])
        counts = np.bincount(
            pair_term_ids * n_groups + groups[pair_text_ids],
            minlength=len(terms) * n_groups,
        )
        count_lists = pa.FixedSizeListArray.from_arrays(counts, n_groups).cast(
            pa.list_(pa.int64())
        )
        is_new = pc.greater_equal(pc.utf8_length(terms), min_length)
        batches.append(
            pa.record_batch({"term": terms, "counts": count_lists}).filter(is_new)
        )
    return pa.concat_batches(batches)


def extract_features(
    strings: pa.Array, lexicon: Lexicon, versions: np.ndarray
) -> np.ndarray:
    """Return one row per text in ``FEATURE_NAMES`` order, using that text's lexicon version."""
    tokens = _TokenisedTexts(strings)
    matches, weights = _find_lexicon_matches(tokens, lexicon, versions)
    seeds = tokens.positions(pc.is_in(tokens.plain, pa.array(SEED_WORDS)))
    pronouns = tokens.positions(pc.is_in(tokens.plain, pa.array(SECOND_PERSON_WORDS)))
    insults = np.union1d(matches, seeds)
    distances = _nearest_target_distances(insults, pronouns, tokens.text_of)
    is_multichar = pc.greater(pc.utf8_length(tokens.plain), 1)
    features = {
        "seed_density": tokens.rate(seeds),
        "lexicon_density": tokens.rate(matches),
        "weighted_density": tokens.rate(matches, weights),
        "strong_density": tokens.rate(matches[weights >= STRONG_WEIGHT_THRESHOLD]),
        "lexicon_mass": tokens.total(matches, weights),
        "strongest_term": tokens.highest(matches, weights),
        "second_person_rate": tokens.rate(pronouns),
        "second_person_proximity": tokens.highest(insults, 1 / (1 + distances)),
        "addressed_density": tokens.rate(insults[distances <= SECOND_PERSON_WINDOW]),
        "shouting_rate": tokens.rate(
            tokens.positions(pc.and_(pc.utf8_is_upper(tokens.spellings), is_multichar))
        ),
        "obfuscation_rate": tokens.rate(tokens.positions(tokens.obfuscated)),
        **_compute_byte_class_rates(strings),
    }
    return np.column_stack([features[name] for name in FEATURE_NAMES])


def _deobfuscate(word: str) -> str:
    """Decode leetspeak, strip separators and collapse runs of three or more equal characters."""
    return re.sub(r"(.)\1{2,}", r"\1", word.translate(_LEETSPEAK_TABLE))


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort((first << 32) | second)
    pairs = pairs[run_offsets(pairs)[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _find_lexicon_matches(
    tokens: _TokenisedTexts, lexicon: Lexicon, versions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of tokens that match the lexicon, and each one's highest term weight."""
    term_indices = np.stack(
        [pc.index_in(terms, lexicon.terms).fill_null(-1) for terms in tokens.terms()]
    )
    positions = tokens.positions((term_indices >= 0).any(axis=0))
    padded = np.pad(lexicon.weights, ((0, 1), (0, 0)))
    weights = padded[
        term_indices[:, tokens.spelling_of[positions]],
        versions[tokens.text_of[positions]],
    ].max(axis=0)
    return positions[weights > 0], weights[weights > 0]


def _nearest_target_distances(
    positions: np.ndarray, targets: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return each position's token distance to the nearest target in its text, or inf if none."""
    if not len(targets):
        return np.full(len(positions), np.inf)
    neighbours = targets.take(
        np.searchsorted(targets, positions) + [[-1], [0]], mode="clip"
    )
    same_text = text_ids[neighbours] == text_ids[positions]
    return np.where(same_text, abs(neighbours - positions), np.inf).min(axis=0)


def _compute_byte_class_rates(strings: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(strings)
    rates = {}
    for name, chars in _BYTE_CLASSES.items():
        lookup_table = bytes(chr(byte) in chars for byte in range(256))
        positions = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(lookup_table), bool)
        )
        rates[name] = np.diff(np.searchsorted(positions, offsets)) / np.maximum(
            np.diff(offsets), 1
        )
    return rates
