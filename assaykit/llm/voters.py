"""Cheap, noisy labelling functions for toxicity. Each votes for one fixed class or abstains."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from assaykit.llm.batches import map_texts
from assaykit.llm.terms import TokenizedTerms, to_term_array

# A text's votes are packed into a bitmask, and the label model processes each distinct mask once.
MAX_VOTERS = 20


@dataclass(frozen=True)
class LexiconVoter:
    """Votes if a text has at least ``least`` term matches and ``density`` matches per word.

    Setting ``absence`` inverts the condition.
    """

    name: str
    terms: tuple[str, ...]
    toxic: bool = True
    least: int = 1
    density: float = 0.0
    absence: bool = False


@dataclass(frozen=True)
class PatternVoter:
    """Votes if an RE2 pattern matches anywhere in a text."""

    name: str
    pattern: str
    toxic: bool = True


Voter = LexiconVoter | PatternVoter


def _parse_lexicon(words: str) -> tuple[str, ...]:
    return tuple(words.split())


# Common abusive and polite words and phrases in English, German, French and Spanish.
SEED_VOTERS: tuple[Voter, ...] = (
    LexiconVoter(
        "name_calling",
        _parse_lexicon(
            """clown cretin dumbass fool freak idiot idiots imbecile jerk loser losers moron morons
            scum scumbag depp dummkopf trottel versager abruti crétin imbécile idiota imbécil"""
        ),
    ),
    LexiconVoter(
        "contempt",
        _parse_lexicon(
            """brainless disgusting dumb filthy pathetic stupid trash ugly vile worthless
            dumm ekelhaft erbärmlich débile minable stupide asqueroso estúpido patético"""
        ),
    ),
    LexiconVoter(
        "profanity",
        _parse_lexicon("""asshole bastard bitch bullshit fuck fucking shit
            arschloch scheiße connard merde putain cabrón gilipollas mierda"""),
    ),
    LexiconVoter(
        "courtesy",
        _parse_lexicon(
            "appreciate please regards thanks welcome bitte danke merci gracias"
        ),
        toxic=False,
    ),
    PatternVoter(
        "direct_insult",
        r"(?i)\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:idiot|moron|loser|stupid|dumb|pathetic)",
    ),
    PatternVoter(
        "threat",
        r"(?i)\b(?:i|we)(?:'ll| will| am going to) (?:kill|hurt|destroy) you\b",
    ),
    PatternVoter(
        "dismissal", r"(?i)\b(?:shut up|get lost|go to hell|drop dead|kill yourself)\b"
    ),
    PatternVoter(
        "masked_abuse",
        r"(?i)\b(?:f[*#@]+c?k|sh[*#1!]t|b[*#1!]tch|[i1]d[i1]0t|m0r[o0]n)",
    ),
    PatternVoter("shouting", r"\b[A-Z]{3,} [A-Z]{3,} [A-Z]{3,}!!"),
)


def build_lexicon_voters(
    lexicon: Sequence[str], seed_voters: Sequence[Voter]
) -> tuple[Voter, ...]:
    """Build toxic voters from a learned lexicon, plus a non-toxic voter for abuse-free texts."""
    lexicon = tuple(lexicon)
    return (
        LexiconVoter(
            "learned_word", tuple(term for term in lexicon if not term.endswith("*"))
        ),
        LexiconVoter(
            "learned_stem", tuple(term for term in lexicon if term.endswith("*"))
        ),
        LexiconVoter("learned_repeatedly", lexicon, least=2),
        LexiconVoter("learned_densely", lexicon, density=1 / 200),
        LexiconVoter(
            "no_abuse",
            lexicon + get_abusive_terms(seed_voters),
            toxic=False,
            absence=True,
        ),
    )


def get_abusive_terms(voters: Sequence[Voter]) -> tuple[str, ...]:
    """Return the terms that any of the lexicon voters treats as evidence of toxicity."""
    toxic_voters = [
        v for v in voters if isinstance(v, LexiconVoter) and v.toxic and not v.absence
    ]
    return tuple(term for voter in toxic_voters for term in voter.terms)


def vote_bitmask(text: Column, voters: Sequence[Voter]) -> Column:
    """Return a bitmask with bit n set if voter n votes on the full text. Null counts as empty."""
    if len(voters) > MAX_VOTERS:
        raise ValueError(f"At most {MAX_VOTERS} voters are supported.")
    lexicons = {
        v: to_term_array(v.terms) for v in voters if isinstance(v, LexiconVoter)
    }
    all_terms = to_term_array([term for voter in lexicons for term in voter.terms])
    term_masks = {
        v: pc.is_in(all_terms, terms).to_numpy(False) for v, terms in lexicons.items()
    }
    voters_with_masks = [(voter, term_masks.get(voter)) for voter in voters]

    def compute_votes(texts: pa.Array) -> pa.Array:
        terms = TokenizedTerms.of(texts)
        bitmasks = np.zeros(len(texts), np.int64)
        counts = terms.counts(all_terms)
        for bit_index, (voter, term_mask) in enumerate(voters_with_masks):
            if term_mask is None:
                voted = pc.match_substring_regex(texts, voter.pattern).to_numpy(False)
            else:
                min_matches = np.maximum(
                    voter.least, voter.density * terms.words.lengths
                )
                voted = (counts.times(term_mask) >= min_matches) != voter.absence
            bitmasks |= voted.astype(np.int64) << bit_index
        return pa.array(bitmasks)

    return map_texts(make_valid_utf8(text), compute_votes, "bigint")
