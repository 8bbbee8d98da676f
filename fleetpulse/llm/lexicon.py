"""Map words to the token classes used by the abuse detection grammar."""

import re
from dataclasses import dataclass

from fleetpulse.llm.grammar import (
    INSULT,
    INTENSIFIER,
    INTENT,
    NEGATION,
    OTHER,
    PAUSE,
    QUOTE,
    REPORT,
    TARGET,
    VIOLENCE,
)

# Seed words in English, German, French and Spanish. Additional insults are learned from labels.
SEED_WORDS = {
    INSULT: """idiot idiots moron morons imbecile cretin stupid dumb fool loser losers jerk scum
        trash clown pathetic worthless disgusting bastard asshole bitch
        dummkopf trottel arschloch abschaum versager dumm
        imbécile crétin abruti connard ordure stupide
        idiota imbécil estúpido estúpida gilipollas escoria""",
    INTENSIFIER: """absolute complete total utter damn fucking
        totaler verdammter sale espèce maldito maldita""",
    VIOLENCE: """kill murder hurt stab shoot strangle punch
        töte erschieße erwürge tuer frapper matar golpear""",
    INTENT: "will i'll we'll gonna going should werde werden vais allons voy vamos",
    TARGET: """you you're your yourself yourselves
        du dich dir euch tu toi vous eres sois usted ustedes""",
    NEGATION: """not no never nobody isn't aren't wasn't don't doesn't didn't won't wouldn't
        nicht kein keine nie niemals pas jamais nunca jamás""",
    REPORT: """said says wrote writes claimed claims called shouted quoted reported alleged
        sagte schrieb nannte dit écrit traité dijo escribió llamó""",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", : but aber mais pero",
}

# A learned term ending in this wildcard is a stem, which matches every word with that prefix.
STEM_WILDCARD = "*"
STEM_LENGTHS = range(4, 9)

_TOKEN_PATTERN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)*|[\"“”„«»,:]")


@dataclass(frozen=True)
class Lexicon:
    """A mapping from lower-case words to token classes, plus stems of additional insults."""

    classes: dict[str, int]
    stems: tuple[str, ...]

    @classmethod
    def with_insults(cls, terms: tuple[str, ...] = ()) -> "Lexicon":
        """Build a lexicon from the seed words, adding the given words and stems as insults."""
        learned = {term: INSULT for term in terms if not term.endswith(STEM_WILDCARD)}
        seeds = {
            word: symbol
            for symbol, words in SEED_WORDS.items()
            for word in words.split()
        }
        return cls(
            learned | seeds,
            tuple(term[:-1] for term in terms if term.endswith(STEM_WILDCARD)),
        )

    def symbols(self, clause: str) -> list[int]:
        """Return the token class of each word and punctuation token in a lower-case clause."""
        return [
            self.symbol(token)
            for token in _TOKEN_PATTERN.findall(clause.replace("’", "'"))
        ]

    def symbol(self, word: str) -> int:
        """Return a word's token class. A word with an apostrophe is an insult if any part is."""
        if word in self.classes:
            return self.classes[word]
        if "'" in word:
            return INSULT if INSULT in map(self.symbol, word.split("'")) else OTHER
        return INSULT if word.startswith(self.stems) else OTHER

    def trigger_pattern(self) -> str:
        """Return a prefilter regex that matches every clause that could have a nonzero score."""
        words = (
            word
            for word, symbol in self.classes.items()
            if symbol in (INSULT, VIOLENCE)
        )
        return "|".join(map(re.escape, sorted([*words, *self.stems])))
