"""A weighted grammar for detecting abusive clauses, composed of five finite-state transducers over word classes.

The insult and threat transducers emit matches. The target, negation and reported-speech transducers scale each
match's weight based on its context. The weight of a clause is the sum of its match weights:

=====================================  ====
idiot                                  1
you are a complete idiot               5
you are not an idiot                   0.2
she said that you are an idiot         0.4
take out the trash; kill the process   0
you are trash                          2
I will kill you                        4
=====================================  ====
"""

from collections.abc import Iterator, Mapping
from functools import reduce
from operator import itemgetter

import regex

from safetylake.llm.documents import WORD_PATTERN, split_words
from safetylake.llm.transducers import State, Symbol, Transducer

# Built-in lexicon by word class: English, plus the most common German, French and Spanish function words.
# Words are split on apostrophes, so "you're" becomes "you re" and "isn't" becomes "isn t".
WORD_CLASSES = {
    "insult": "asshole bastard bitch cretin dumbass idiot idiots imbecile loser losers moron morons scum scumbag",
    "slight": "clown disgusting dumb fool garbage pathetic pig rat stupid trash ugly useless worthless",
    "harm": "beat burn choke destroy hang hurt kill murder punch shoot slap stab strangle",
    "intent": "go going gonna ll shall should wanna want will won",
    "target": "du dich eres te toi tu tú u vous ya you your yourself yourselves",
    "link": "a ain all am an are aren be bist ein eine es êtes is isn just like look re such to un una une were",
    "intensifier": "absolute bloody complete completely damn fucking really so total totally utter very",
    "negator": "cannot hardly jamais kein keine never nicht no nor not nunca pas t",
    "reporter": "alleged called claimed claims dijo quoted reported sagte said says shouted told wrote yelled",
    "quote": '" “ ” „ « »',
    "pause": ", : and but",
    "stop": ". ! ? ;",
}
# Length of the prefix used as a word's stem, which is shared by its inflections and compounds.
STEM_LETTERS = 5

_STEM_PREFIX = itemgetter(slice(STEM_LETTERS))
_TRIGGERS = ("insult", "slight", "harm")
_MATCHES = ("abuse", "threat")
_CLAUSE_ENDS = ("stop", "line_end")
_ALPHABET = (*WORD_CLASSES, "word", "line_end", *_MATCHES)
_TOKEN = regex.compile(rf'{WORD_PATTERN}|[\n"“”„«»,:.!?;]')

Step = tuple[State, Symbol, float]


def _insult_transition(intensified: bool, symbol: Symbol) -> Step:
    """Tag insults as abuse, with a slightly higher weight after an intensifier or another derogatory word."""
    weight = 1.25 if intensified and symbol in ("insult", "slight") else 1.0
    return (
        symbol in ("intensifier", "insult", "slight"),
        "abuse" if symbol == "insult" else symbol,
        weight,
    )


def _threat_transition(seen: str, symbol: Symbol) -> Step:
    """Emit a threat when a target follows a harm verb, doubling the weight if an intent word precedes the verb."""
    if symbol == "target" and seen in ("harm", "intended harm"):
        return "nothing", "threat", 4.0 if seen == "intended harm" else 2.0
    if symbol == "harm":
        return "intended harm" if seen == "intent" else "harm", symbol, 1.0
    has_intent = symbol == "intent" or (
        seen == "intent" and symbol in ("link", "intensifier", "negator")
    )
    return "intent" if has_intent else "nothing", symbol, 1.0


def _target_transition(aimed: bool, symbol: Symbol) -> Step:
    """Scale abuse directed at the reader by 4. Ambiguous words like "trash" count as abuse only in this context."""
    if aimed and symbol in ("abuse", "slight"):
        return True, "abuse", 4.0 if symbol == "abuse" else 2.0
    return (
        symbol == "target" or (aimed and symbol in ("link", "intensifier", "negator")),
        symbol,
        1.0,
    )


def _negation_transition(negated: bool, symbol: Symbol) -> Step:
    """Scale matches after a negator by 0.05 if only link, intensifier, intent or harm words come in between."""
    if negated and symbol in _MATCHES:
        return True, symbol, 0.05
    return (
        symbol == "negator"
        or (negated and symbol in ("link", "intensifier", "intent", "harm")),
        symbol,
        1.0,
    )


def _reported_speech_transition(voice: str, symbol: Symbol) -> Step:
    """Scale matches in reported speech by 0.1: the rest of a clause after a reporting verb, or a quote it opens."""
    if symbol in _MATCHES:
        return voice, symbol, 1.0 if voice == "own" else 0.1
    transitions = {
        ("own", "reporter"): "reported",
        ("reported", "stop"): "own",
        ("reported", "quote"): "quoted",
        ("quoted", "quote"): "own",
    }
    return (
        "own" if symbol == "line_end" else transitions.get((voice, symbol), voice),
        symbol,
        1.0,
    )


_CASCADE = (
    (False, _insult_transition),
    ("nothing", _threat_transition),
    (False, _target_transition),
    (False, _negation_transition),
    ("own", _reported_speech_transition),
)


class AbuseGrammar:
    """Detects abusive clauses using the composed transducer and its lexicon.

    ``insults`` adds words with weights up to 1. ``stems`` does the same by prefix for words not in the lexicon.
    """

    def __init__(
        self,
        insults: Mapping[str, float] | None = None,
        stems: Mapping[str, float] | None = None,
    ) -> None:
        self._machine = reduce(
            Transducer.compose,
            (Transducer(_ALPHABET, start, rule) for start, rule in _CASCADE),
        )
        base_lexicon = {
            word: symbol
            for symbol, words in WORD_CLASSES.items()
            for word in words.split()
        }
        custom_insults = (
            word for word in insults or {} if base_lexicon.get(word) in (None, "slight")
        )
        self._weights = {word: insults[word] for word in custom_insults}
        self._classes = (
            base_lexicon | dict.fromkeys(self._weights, "insult") | {"\n": "line_end"}
        )
        self._triggers = {
            word.encode()
            for word, symbol in self._classes.items()
            if symbol in _TRIGGERS
        }
        self._stems = dict(stems or {})
        self._trigger_starts = {_STEM_PREFIX(stem.encode()) for stem in self._stems}

    def clauses(self, text: str) -> list[dict]:
        """Return matching clauses with ``start`` and ``end`` in code points, top-weighted ``kind`` and ``weight``."""
        # Skip the transducer if there is no trigger word or stem, since it cannot emit a match.
        words = split_words(text)
        if self._triggers.isdisjoint(words) and self._trigger_starts.isdisjoint(
            map(_STEM_PREFIX, words)
        ):
            return []
        return list(self._matched_clauses(text))

    def _symbol(self, word: str) -> Symbol:
        return self._classes.get(word) or (
            "insult" if word[:STEM_LETTERS] in self._stems else "word"
        )

    def _weight(self, word: str) -> float:
        return (
            self._weights.get(word, 1.0)
            if word in self._classes
            else self._stems[word[:STEM_LETTERS]]
        )

    def _matched_clauses(self, text: str) -> Iterator[dict]:
        tokens = list(_TOKEN.finditer(text + "\n"))
        words = [token[0].lower() for token in tokens]
        clause_start, matches = 0, []
        for index, arc in enumerate(self._machine.run(map(self._symbol, words))):
            if arc.output in _MATCHES:
                matches.append((arc.weight * self._weight(words[index]), arc.output))
            elif arc.output in _CLAUSE_ENDS:
                if matches:
                    span = {
                        "start": tokens[clause_start].start(),
                        "end": tokens[index - 1].end(),
                    }
                    yield span | {
                        "kind": max(matches)[1],
                        "weight": sum(weight for weight, _ in matches),
                    }
                clause_start, matches = index + 1, []
