"""Boilerplate patterns, announcement patterns and keyword lists for monetary policy statements."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from ledgerloom.functions.text import SPECIAL_WHITESPACE

# Boilerplate is removed in this order. Block patterns match up to the next blank line or the end of the text.
BOILERPLATE_PATTERNS = [
    r"For release at \p{Nd}+:\p{Nd}+ [ap]\.m\. E[SD]T",
    "For immediate release",
    r"Implementation Note.*?(?=\n\n|\z)",
    r"Voting for this action:.*?(?=\n\n|\z)",
    r"Voting against.*?(?=\n\n|\z)",
    f"https?://[^ {SPECIAL_WHITESPACE}]+",
    r"\*{3,}",
    r"\p{Nd}{4}/monetary\p{Nd}+[a-z]*\.htm",
]

# Match rate increases, cuts, holds, asset purchases and balance sheet reduction in lowercase text.
# There is one pattern per leading word, because Java matches those more than twice as fast as an alternation.
MENTION_PATTERNS = {
    "mentions_rate_increase": [
        verb + ".{0,30}(?:rate|federal funds)" for verb in ("raise", "increase", "hike")
    ],
    "mentions_rate_cut": [
        verb + ".{0,30}(?:rate|federal funds)"
        for verb in ("cut", "lower", "reduce", "decrease")
    ],
    "mentions_hold": [
        verb + ".{0,30}(?:rate|federal funds|target)"
        for verb in ("maintain", "hold", "keep")
    ],
    "mentions_qe": ["asset purchase", "quantitative eas", "purchase program"],
    "mentions_qt": ["balance sheet.{0,20}reduc", "quantitative tight", "runoff"],
}

# Keyword lists are manually maintained and embedded in the query plan. This limit guards against a wrong input table.
MAX_TERMS = 100_000


@dataclass(frozen=True)
class TextRules:
    """Java regex patterns: ``boilerplate`` to remove in order, and ``mentions`` to detect, keyed by flag name."""

    boilerplate: Sequence[str] = tuple(BOILERPLATE_PATTERNS)
    mentions: Mapping[str, Sequence[str]] = field(default_factory=MENTION_PATTERNS.copy)


@dataclass(frozen=True)
class Keywords:
    """Lowercase terms that signal tighter policy, looser policy and uncertainty.

    Terms match as substrings, such as "ease" in "increase", unless ``whole_words`` is set.
    """

    hawkish: list[str]
    dovish: list[str]
    uncertainty: list[str]
    whole_words: bool = False

    @classmethod
    def from_table(cls, terms: DataFrame, whole_words: bool = False) -> "Keywords":
        """Load keywords from the ``category`` and ``term`` columns, ignoring unknown categories and empty terms."""
        terms_by_category = {"hawkish": [], "dovish": [], "uncertainty": []}
        valid_terms = terms.filter(
            terms.category.isin(*terms_by_category) & (terms.term != "")
        )
        rows = valid_terms.selectExpr("category", "lower(term)").take(MAX_TERMS + 1)
        if len(rows) > MAX_TERMS:
            raise ValueError(
                f"more than {MAX_TERMS} keywords; score a vocabulary of this size as a valence table"
            )
        for category, term in rows:
            terms_by_category[category].append(term)
        return cls(**terms_by_category, whole_words=whole_words)
