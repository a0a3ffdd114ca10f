"""Lexicon and regex labeling functions that vote on whether a text is toxic, or abstain."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbline.llm.toxicity.lexicons import Features
from ebbline.llm.words import hash_strings

# Each text's votes are packed into a bitmask, so a corpus has at most 2^MAX_LABELING_FUNCTIONS distinct bitmasks.
MAX_LABELING_FUNCTIONS = 20


@dataclass(frozen=True)
class Voter:
    """A labeling function that votes if at least `min_terms` distinct terms match `features`, or `pattern` matches.

    Patterns use RE2 syntax.
    """

    name: str
    features: tuple[int, ...] = ()
    pattern: str | None = None
    says_toxic: bool = True
    min_terms: int = 1

    @classmethod
    def of_words(cls, name: str, words: str, says_toxic: bool = True) -> "Voter":
        return cls(
            name,
            tuple(hash_strings(pa.array(words.lower().split())).tolist()),
            says_toxic=says_toxic,
        )


# Labeling functions for common English abuse, plus two that indicate non-toxic text.
ENGLISH_LABELING_FUNCTIONS = (
    Voter.of_words(
        "name_calling",
        "cretin fool idiot idiots imbecile jerk loser losers moron morons",
    ),
    Voter.of_words(
        "contempt",
        "brainless disgusting dumb idiotic pathetic repulsive stupid ugly useless worthless",
    ),
    Voter.of_words(
        "dehumanising", "filth garbage parasites scum subhuman trash vermin"
    ),
    Voter.of_words(
        "profanity", "asshole bastard bitch bullshit fuck fucker fucking shit"
    ),
    Voter(
        "addressed",
        pattern=r"(?i)\byou(?:'re| are)? (?:so |such )?(?:an? )?(?:dumb|fool|idiot|loser|stupid)",
    ),
    Voter("threat", pattern=r"(?i)\b(?:beat|hurt|kill|shoot|stab) (?:you|yourself)\b"),
    Voter(
        "dismissal",
        pattern=r"(?i)\b(?:drop dead|go to hell|i hate you|screw you|shut up)\b",
    ),
    Voter("masked_profanity", pattern=r"(?i)\b(?:b[*1!]tch|f[*#@]+c?k|sh[*1!]t)"),
    Voter.of_words(
        "courtesy",
        "appreciate grateful kindly please sincerely thank thanks",
        says_toxic=False,
    ),
    Voter.of_words(
        "formal",
        "abstract copyright hereby licence license licensed pursuant",
        says_toxic=False,
    ),
)


def build_lexicon_labeling_functions(features: np.ndarray, count: int) -> list[Voter]:
    """Split support-ordered features round-robin into balanced lexicons, plus one that requires two matching terms."""
    lexicons = [
        Voter(f"found_{i}", tuple(features[i::count].tolist()))
        for i in range(min(count, len(features)))
    ]
    return [*lexicons, Voter("found_twice", tuple(features.tolist()), min_terms=2)]


class LabelingFunctionApplier:
    """Applies labeling functions to texts and collects their votes."""

    def __init__(self, labeling_functions: Sequence[Voter]):
        if len(labeling_functions) > MAX_LABELING_FUNCTIONS:
            raise ValueError(f"a panel has at most {MAX_LABELING_FUNCTIONS} voters")
        self.voters = tuple(labeling_functions)
        masks = {}
        for i, lf in enumerate(labeling_functions):
            masks |= {
                feature: masks.get(feature, 0) | 1 << i for feature in lf.features
            }
        self.features = np.array(list(masks), np.int64)
        self._bits = np.array(list(masks.values()), np.int64)

    def ballots(self, features: Features) -> np.ndarray:
        """Return a bitmask for each text, with bit i set if labeling function i votes."""
        terms, feature_indices = features.matching(self.features)
        term_masks = feature_indices.holding(self._bits[feature_indices.values]).reduce(
            np.bitwise_or
        )[terms.values]
        vote_masks = np.zeros(len(terms), np.int64)
        for i, lf in enumerate(self.voters):
            vote_masks[
                terms.holding(term_masks >> i & 1).reduce(np.add) >= lf.min_terms
            ] |= (1 << i)
        patterns = {i: lf.pattern for i, lf in enumerate(self.voters) if lf.pattern}
        # Prefilter with a single combined regex, since few texts match any pattern.
        rows = np.flatnonzero(
            pc.match_substring_regex(
                features.texts, "|".join(f"(?:{p})" for p in patterns.values())
            )
        )
        for i, pattern in patterns.items():
            vote_masks[
                rows[
                    np.asarray(
                        pc.match_substring_regex(features.texts.take(rows), pattern)
                    )
                ]
            ] |= (1 << i)
        return vote_masks

    def votes(self, vote_masks: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a binary matrix with one column per labeling function."""
        return (vote_masks[:, None] >> np.arange(len(self.voters)) & 1).astype(np.int8)
