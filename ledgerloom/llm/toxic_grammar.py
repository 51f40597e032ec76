"""A weighted grammar for detecting abusive clauses, composed of five finite-state transducers.

Each token is mapped to a word class. The insult and threat transducers emit a hit when a pattern
matches, and the target, negation and reported-speech transducers reweight each hit based on the
preceding context. For example, "you are an idiot" scores much higher than "idiot", and "you are
not an idiot" scores lower.
"""

import re
from collections.abc import Iterator, Mapping
from enum import IntEnum, auto
from functools import reduce
from typing import NamedTuple

import ahocorasick

from ledgerloom.llm.transducers import Arc, Transducer

THREAT_WEIGHT = 2.0
ANNOUNCED_THREAT_WEIGHT = 5.0
TARGET_WEIGHT = 3.0
NEGATION_WEIGHT = 0.1
REPORTED_SPEECH_WEIGHT = 0.15

# A lexicon entry such as "idiot*" matches any longer word with that five-letter prefix.
STEM_LETTERS, ANY_ENDING = 5, "*"


class WordClass(IntEnum):
    """Word, punctuation and hit classes. ``DISOWNED_*`` hits are negated or in reported speech."""

    OTHER = auto()
    INSULT = auto()
    HARM = auto()
    INTENT = auto()
    SPEAKER = auto()
    TARGET = auto()
    POSSESSIVE = auto()
    DEAR = auto()
    LINK = auto()
    NEGATION = auto()
    OPINION = auto()
    REPORT = auto()
    QUOTE = auto()
    UNQUOTE = auto()
    AND = auto()
    PAUSE = auto()
    BREAK = auto()
    INSULT_HIT = auto()
    THREAT_HIT = auto()
    DISOWNED_INSULT = auto()
    DISOWNED_THREAT = auto()


UNASSERTED_HITS = {
    WordClass.INSULT_HIT: WordClass.DISOWNED_INSULT,
    WordClass.THREAT_HIT: WordClass.DISOWNED_THREAT,
}
HIT_KINDS = {
    WordClass.INSULT_HIT: "insult",
    WordClass.THREAT_HIT: "threat",
    WordClass.DISOWNED_INSULT: "insult",
    WordClass.DISOWNED_THREAT: "threat",
}

_NEGATION_TERMINATORS = frozenset(
    {
        WordClass.OTHER,
        WordClass.SPEAKER,
        WordClass.DEAR,
        WordClass.AND,
        WordClass.PAUSE,
        WordClass.BREAK,
        WordClass.QUOTE,
        WordClass.UNQUOTE,
    }
)

# Seed lexicon of English, German, French and Spanish insults, extended from labelled documents.
INSULTS = """
    idiot idiots moron morons imbecile stupid dumb loser losers pathetic worthless disgusting scum
    jerk bastard asshole bitch
    dummkopf trottel arschloch abschaum
    crétin connard abruti imbécile
    idiota estúpido imbécil gilipollas
""".split()

# The rest of the grammar's vocabulary, in the same four languages.
FUNCTION_WORDS = {
    WordClass.HARM: """
        kill murder hurt stab shoot strangle punch
        töte töten erschieße   tuer tue frapper   matar mato golpear
    """,
    WordClass.INTENT: "will shall gonna going i'll we'll   werde werden   vais allons   voy vamos",
    WordClass.SPEAKER: "i i've we we've   ich wir   je j'ai nous   yo nosotros",
    WordClass.POSSESSIVE: "your his their   dein deine deinen   ta votre   tus",
    WordClass.DEAR: """
        family wife husband kid kids child children mother father son daughter face head neck
        familie frau kinder   famille femme enfants   familia esposa hijos
    """,
    WordClass.TARGET: """
        you you're yourself he he's him she she's her they they're them
        du dich ihr euch   tu toi vous   tú usted eres
    """,
    WordClass.LINK: """
        am is are was were be a an the to such so very really just all total complete
        bist seid ist ein eine   es êtes est un une   una muy tan
    """,
    WordClass.NEGATION: """
        not no never nobody isn't aren't wasn't weren't don't doesn't didn't won't wouldn't
        nicht kein keine nie   pas jamais   nunca
    """,
    WordClass.OPINION: """
        think believe mean want intend wish say call consider
        denke glaube finde   pense crois veux   pienso creo quiero
    """,
    WordClass.REPORT: """
        said says wrote writes called calls told claimed shouted quoted according
        sagte schrieb nannte   dit écrit traité   dijo escribió llamó
    """,
    WordClass.QUOTE: '" “ ” „ « »',
    WordClass.AND: "and   und   et   y",
    WordClass.PAUSE: ", :",
    WordClass.BREAK: "; but   aber   mais   pero",
}

_TOKEN_PATTERN = re.compile(r"""[^\W\d_]+(?:'[^\W\d_]+)?|[",;:“”„«»]""")
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")


def _insult_transition(state: str, word: WordClass) -> Arc:
    """Emit a hit for each insult word."""
    return Arc(state, WordClass.INSULT_HIT if word == WordClass.INSULT else word)


def _threat_transition(state: str, word: WordClass) -> Arc:
    """Emit a hit for a harm verb aimed at a person, their relatives or their body.

    The hit has a higher weight after an intent word such as "will".
    """
    base_state, _, has_possessive = state.partition(" to someone's ")
    if base_state in ("harm", "announced harm"):
        if word == (WordClass.DEAR if has_possessive else WordClass.TARGET):
            weight = THREAT_WEIGHT if base_state == "harm" else ANNOUNCED_THREAT_WEIGHT
            return Arc("idle", WordClass.THREAT_HIT, weight)
        if word == WordClass.POSSESSIVE:
            return Arc(f"{base_state} to someone's own", word)
    if word == WordClass.HARM and state == "announced to someone":
        return Arc("idle", WordClass.THREAT_HIT, ANNOUNCED_THREAT_WEIGHT)
    if word == WordClass.HARM:
        return Arc("announced harm" if state == "announced" else "harm", word)
    if word == WordClass.TARGET and state == "announced":
        return Arc("announced to someone", word)
    if word == WordClass.INTENT or (
        state == "announced" and word in (WordClass.LINK, WordClass.NEGATION)
    ):
        return Arc("announced", word)
    return Arc("idle", word)


def _target_transition(state: str, word: WordClass) -> Arc:
    """Upweight an insult separated from its target only by linking words or negations."""
    if state == "aimed" and word in (
        WordClass.INSULT_HIT,
        WordClass.LINK,
        WordClass.NEGATION,
    ):
        return Arc(state, word, TARGET_WEIGHT if word == WordClass.INSULT_HIT else 1.0)
    return Arc(
        "aimed" if word in (WordClass.TARGET, WordClass.POSSESSIVE) else "idle", word
    )


def _unasserted_arc(state: str, word: WordClass, weight: float) -> Arc:
    return Arc(
        state, UNASSERTED_HITS.get(word, word), weight if word in HIT_KINDS else 1.0
    )


def _negation_transition(state: str, word: WordClass) -> Arc:
    """Downweight hits within a negation's scope, which ends at any of ``_NEGATION_TERMINATORS``.

    The scope extends through an opinion verb, as in "I don't think you are", but ends if a target
    immediately follows the negation, as in "no you idiot".
    """
    if word in _NEGATION_TERMINATORS or (
        state == "just negated" and word == WordClass.TARGET
    ):
        return Arc("idle", word)
    if word == WordClass.NEGATION:
        return Arc("just negated", word)
    return (
        Arc(state, word)
        if state == "idle"
        else _unasserted_arc("negated", word, NEGATION_WEIGHT)
    )


def _reported_speech_transition(state: str, word: WordClass) -> Arc:
    """Downweight hits that are quoted or attributed to someone other than the speaker.

    Unquoted reported speech ends at a ``BREAK`` token or when the speaker resumes with "and I".
    """
    if state == "quoted":
        ends_scope = word in (WordClass.QUOTE, WordClass.UNQUOTE)
        return _unasserted_arc(
            "idle" if ends_scope else state, word, REPORTED_SPEECH_WEIGHT
        )
    if word == WordClass.QUOTE:
        return Arc("quoted", word)
    ends_scope = word == WordClass.BREAK or (
        state == "reported and" and word == WordClass.SPEAKER
    )
    if state.startswith("reported") and not ends_scope:
        return _unasserted_arc(
            "reported and" if word == WordClass.AND else "reported",
            word,
            REPORTED_SPEECH_WEIGHT,
        )
    if word == WordClass.SPEAKER or (state == "speaking" and word == WordClass.LINK):
        return Arc("speaking", word)
    return Arc(
        "reported" if word == WordClass.REPORT and state == "idle" else "idle", word
    )


TRANSDUCERS = [
    Transducer.build(WordClass, "idle", transition)
    for transition in (
        _insult_transition,
        _threat_transition,
        _target_transition,
        _negation_transition,
        _reported_speech_transition,
    )
]
GRAMMAR = reduce(Transducer.compose, TRANSDUCERS)


class Clause(NamedTuple):
    """A span between clause delimiters that contains at least one hit.

    ``kind`` comes from the highest-weighted hit, and ``weight`` is the sum over all hits.
    ``asserted`` is true unless every hit is negated or in reported speech.
    """

    start: int
    end: int
    kind: str
    weight: float
    asserted: bool


def normalize_text(text: str) -> str:
    """Lowercase the text and normalize apostrophes, preserving character offsets."""
    return text.replace("İ", "I").replace("’", "'").lower()


def tokenize(text: str) -> list[str]:
    """Split text into the normalized word and punctuation tokens used by the grammar."""
    return _TOKEN_PATTERN.findall(normalize_text(text))


def stem_of(word: str) -> str | None:
    """Return the wildcard stem shared by a word's inflections and compounds; None if too short."""
    return word[:STEM_LETTERS] + ANY_ENDING if len(word) > STEM_LETTERS else None


class ClauseMatcher:
    """Matches abusive clauses using the grammar and a weighted lexicon of insults and stems."""

    def __init__(self, insults: Mapping[str, float]):
        function_words = {
            word: word_class
            for word_class, words in FUNCTION_WORDS.items()
            for word in words.split()
        }
        self._insults = {
            word: weight
            for word, weight in insults.items()
            if word not in function_words
        }
        self._classes = dict.fromkeys(self._insults, WordClass.INSULT) | function_words
        self._triggers = ahocorasick.Automaton()
        for word in (*self._insults, *FUNCTION_WORDS[WordClass.HARM].split()):
            self._triggers.add_word(word.removesuffix(ANY_ENDING), word)
        self._triggers.make_automaton()

    def clauses(self, text: str) -> list[Clause]:
        """Return all matched clauses in the text.

        The grammar resets at each sentence and needs an insult or a harm verb to emit a hit, so
        sentences that contain neither are skipped.
        """
        text = normalize_text(text)
        if not self._may_hit(text):
            return []
        sentences = (
            sentence
            for sentence in _SENTENCE_PATTERN.finditer(text)
            if self._may_hit(sentence[0])
        )
        return [
            clause
            for sentence in sentences
            for clause in self._read(text, *sentence.span())
        ]

    def _may_hit(self, text: str) -> bool:
        return next(self._triggers.iter(text), None) is not None

    def _class_of(self, token: re.Match) -> WordClass:
        word = token[0]
        prev_char = token.string[token.start() - 1 : token.start()]
        if word == '"' and prev_char.isalnum():
            # After a letter or digit, this is a closing quote or inch mark, never an opening quote.
            return WordClass.UNQUOTE
        return self._classes.get(word) or self._classes.get(
            stem_of(word), WordClass.OTHER
        )

    def _weight_of(self, word: str) -> float:
        entries = (entry for entry in (word, stem_of(word)) if entry in self._insults)
        return max(map(self._insults.get, entries), default=1.0)

    def _read(self, text: str, start: int, end: int) -> Iterator[Clause]:
        tokens = list(_TOKEN_PATTERN.finditer(text, start, end))
        clause_start, hits = 0, []
        for index, arc in enumerate(
            [*GRAMMAR.run(map(self._class_of, tokens)), Arc(0, WordClass.PAUSE)]
        ):
            if arc.output in HIT_KINDS:
                hits.append(
                    (arc.weight * self._weight_of(tokens[index][0]), arc.output)
                )
            elif arc.output in (WordClass.PAUSE, WordClass.BREAK):
                if hits:
                    yield Clause(
                        tokens[clause_start].start(),
                        tokens[index - 1].end(),
                        HIT_KINDS[max(hits)[1]],
                        sum(weight for weight, _ in hits),
                        any(hit in UNASSERTED_HITS for _, hit in hits),
                    )
                clause_start, hits = index + 1, []
