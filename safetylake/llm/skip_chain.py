"""Skip-chain CRF graph construction (Sutton and McCallum, 2004) for labelling names and personal numbers.

Every capitalised word, long number and part of a "first.last@" address is a node. So are two kinds of plain word,
i.e. words with no informative shape: those in caseless scripts, and those that match another node in the same document
case-insensitively. All other tokens are fixed as non-entities and only provide context.

Chain edges connect adjacent nodes. A plain word and its neighbours use each other as context features instead, since
the many edges of a common word would accumulate enough weight to label it a name. Skip edges connect mentions of the
same word or number within a document, at any distance: numbers match on trailing digits, words case-insensitively.
They run from the most informative mention to each of the others, which keeps the edge count linear.
"""

import re
from collections.abc import Sequence
from functools import cache
from itertools import chain

import numpy as np

from safetylake.llm.crf import Graph
from safetylake.llm.pii_patterns import extract_digits, classify_number

TOKEN = re.compile(r"[^\W\d_]\w*|[+(]?[0-9](?:[ ().-]{0,2}[0-9])*+\w*|\S|\n")

# Context cue words by class, and common given names.
CUES = {
    "title": "dr frau herr madame miss monsieur mr mrs ms prof señor señora sir",
    "greeting": "dear hello hi regards sincerely thanks",
    "naming": "author colleague customer name named patient signed surname",
    "speech": "asked replied said says writes wrote",
    "telephony": "call fax mobile phone ring tel telephone",
    "record": "account card iban insurance passport ssn",
    "function": "a all an and at i in is it me my no number of on the this to us was we",
}
GIVEN_NAMES = """ahmed alice ana anna carlos daniel david elena emily emma fatima hans james jane jean john jose juan
    laura linda maria marie mary michael mohammed olga paul peter pierre priya robert sarah sofia thomas wei"""

_WORD_SHAPES = ("capitalised", "given_name", "upper", "initial", "mailbox")
_NUMBER_SHAPES = (
    "phone",
    "card",
    "ip",
    "date",
    "plain_number",
    "grouped_number",
    "long_number",
    "code",
)
_CLASSES = (
    *_WORD_SHAPES,
    *_NUMBER_SHAPES,
    *CUES,
    "word",
    ".",
    "@",
    ",",
    ":",
    "\n",
    "mark",
)
_CLASS_TO_ID = {name: class_id for class_id, name in enumerate(_CLASSES)}
_N_SHAPES = len(_WORD_SHAPES + _NUMBER_SHAPES)
_WORD_TO_CUE = {word: name for name, words in CUES.items() for word in words.split()}
_GIVEN_NAMES = frozenset(GIVEN_NAMES.split())
_IS_INFORMATIVE_CLASS = np.isin(
    _CLASSES, [*(CUES.keys() - {"function"}), "mailbox", "phone", "card"]
)
_DATE = re.compile(
    r"\d{4}-\d\d-\d\d.*|\d\d?[.-]\d\d?[.-]\d{4}|(?:19|20)\d\d ?- ?(?:19|20)\d\d"
)

_SIGNIFICANT_DIGITS = 7
_CONTEXT_OFFSETS = (0, -1, -2, -3, 1)
_PADDING_TOKENS = ["\n"] * 3
_NEIGHBOURING_WORDS, _OTHER_NEIGHBOURS, _SAME_WORD, _SAME_NUMBER = range(4)
# Each node type has its own context feature weights.
_NODE_TYPES = _SHAPED_WORD, _NUMBER, _PLAIN_WORD = range(3)

N_EDGE_TYPES = 4
N_FEATURES = len(_NODE_TYPES) * len(_CONTEXT_OFFSETS) * len(_CLASSES)


def _classify_token(token: str) -> int:
    lowered = token.lower()
    if lowered in _WORD_TO_CUE:
        class_name = _WORD_TO_CUE[lowered]
    elif token.isalpha():
        class_name = _word_shape(token) if token[0].isupper() else "word"
    elif len(token) == 1 and not token.isalnum():
        class_name = token if token in _CLASS_TO_ID else "mark"
    else:
        class_name = _number_shape(token)
    return _CLASS_TO_ID[class_name]


def _word_shape(token: str) -> str:
    if token.isupper():
        return "initial" if len(token) == 1 else "upper"
    return "given_name" if token.lower() in _GIVEN_NAMES else "capitalised"


def _number_shape(token: str) -> str:
    n_digits = len(extract_digits(token))
    if n_digits < _SIGNIFICANT_DIGITS:
        return "word"
    if number_type := classify_number(token):
        return number_type
    if _DATE.fullmatch(token):
        return "date"
    if any(map(str.isalpha, token)):
        return "code"
    return (
        "long_number"
        if n_digits > 12
        else "plain_number" if token.isdigit() else "grouped_number"
    )


class SkipChain:
    """A ``graph`` over a batch of texts, with no cross-text edges. Node i is token ``places[i]`` of ``texts[i]``."""

    def __init__(self, texts: Sequence[str]) -> None:
        tokens_per_text = [TOKEN.findall(text) + _PADDING_TOKENS for text in texts]
        tokens = [*_PADDING_TOKENS, *chain.from_iterable(tokens_per_text)]
        classes = np.fromiter(
            map(cache(_classify_token), tokens), np.int64, len(tokens)
        )
        _mark_mailboxes(tokens, classes)
        text_offsets = np.cumsum([len(_PADDING_TOKENS), *map(len, tokens_per_text)])
        text_ids = (
            np.searchsorted(text_offsets, np.arange(len(tokens)), side="right") - 1
        )
        nodes = _select_nodes(tokens, classes, text_ids)
        self.texts = text_ids[nodes]
        self.places = nodes - text_offsets[self.texts]

        context = np.stack([classes[nodes + offset] for offset in _CONTEXT_OFFSETS])
        node_types = np.digitize(context[0], [len(_WORD_SHAPES), _N_SHAPES])
        is_number = node_types == _NUMBER
        is_plain = node_types == _PLAIN_WORD
        feature_slots = (
            np.arange(len(_CONTEXT_OFFSETS))[:, None] * len(_NODE_TYPES) + node_types
        )
        is_informative = _IS_INFORMATIVE_CLASS[context]
        groups = _group_mentions(
            [tokens[node] for node in nodes.tolist()], is_number, self.texts
        )

        chain_src = np.flatnonzero(
            (np.diff(nodes) == 1) & ~is_plain[:-1] & ~is_plain[1:]
        )
        is_word = ~is_number & (context[0] != _CLASS_TO_ID["upper"])
        chain_types = np.where(
            is_word[chain_src] & is_word[chain_src + 1],
            _NEIGHBOURING_WORDS,
            _OTHER_NEIGHBOURS,
        )
        anchors = _select_anchors(groups, is_informative.sum(axis=0), is_plain)
        skip_dst = np.flatnonzero(anchors != np.arange(len(nodes)))
        # Normalise uninformative features by mention count and chain edge strengths by word pair count,
        # so that repetition alone is not evidence for or against an entity.
        self.graph = Graph(
            features=feature_slots * len(_CLASSES) + context,
            values=np.where(is_informative, 1.0, _inverse_frequencies(groups)),
            left=np.concatenate([chain_src, anchors[skip_dst]]),
            right=np.concatenate([chain_src + 1, skip_dst]),
            kinds=np.concatenate(
                [chain_types, np.where(is_number[skip_dst], _SAME_NUMBER, _SAME_WORD)]
            ),
            is_chain=np.arange(len(chain_src) + len(skip_dst)) < len(chain_src),
            strengths=np.append(
                _inverse_frequencies(
                    groups[chain_src] * len(nodes) + groups[chain_src + 1]
                ),
                np.ones(len(skip_dst)),
            ),
        )


def _select_nodes(
    tokens: list[str], classes: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return the indices of tokens with a shape class, their case variants in the same text, and caseless words."""
    vocabulary: dict[str, int] = {}
    token_to_term_id = {
        token: vocabulary.setdefault(token.casefold(), len(vocabulary))
        for token in set(tokens)
    }
    term_ids = np.fromiter(map(token_to_term_id.get, tokens), np.int64, len(tokens))
    is_caseless = np.array(
        [term.isalpha() and not term[0].islower() for term in vocabulary]
    )
    mention_keys = text_ids * len(vocabulary) + term_ids
    return np.flatnonzero(
        np.isin(mention_keys, mention_keys[classes < _N_SHAPES]) | is_caseless[term_ids]
    )


def _inverse_frequencies(keys: np.ndarray) -> np.ndarray:
    """Return 1 / occurrence count for each element of ``keys``."""
    _, inverse_indices, counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    return 1 / counts[inverse_indices]


def _mark_mailboxes(tokens: list[str], classes: np.ndarray) -> None:
    for i in np.flatnonzero(classes == _CLASS_TO_ID["@"]).tolist():
        if tokens[i - 2] == "." and tokens[i - 1].isalpha() and tokens[i - 3].isalpha():
            classes[[i - 1, i - 3]] = _CLASS_TO_ID["mailbox"]


def _group_mentions(
    tokens: list[str], is_number: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return a group id per node, grouping within each text by case-folded word or trailing digits."""
    keys = list(map(str.casefold, tokens))
    for node in np.flatnonzero(is_number).tolist():
        keys[node] = extract_digits(keys[node])[-_SIGNIFICANT_DIGITS:]
    key_to_id = {key: key_id for key_id, key in enumerate(keys)}
    key_ids = np.fromiter(map(key_to_id.get, keys), np.int64, len(keys))
    return np.unique(text_ids * len(keys) + key_ids, return_inverse=True)[1]


def _select_anchors(
    groups: np.ndarray, n_cues: np.ndarray, is_plain: np.ndarray
) -> np.ndarray:
    """Return each node's anchor: the first node in its group with the most cues, ranking plain words last."""
    order = np.lexsort((-n_cues, is_plain, groups))
    return order[np.unique(groups[order], return_index=True)[1]][groups]
