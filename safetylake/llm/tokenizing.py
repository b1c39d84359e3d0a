"""Encode batches of texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_CACHED_PIECES = 700_000
MAX_CACHED_PIECE_LENGTH = 32

_PIECE_BATCH_SIZE = 4_096


def _byte_class(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_SEPARATOR = _byte_class(b" \n")
_LETTER = _byte_class(bytes(byte for byte in range(128) if chr(byte).isalpha()))
_PUNCTUATION = _byte_class(
    bytes(byte for byte in range(33, 127) if not chr(byte).isalnum())
)
# ASCII control characters and space, plus the UTF-8 lead bytes of all other whitespace.
_MAY_BE_SPACE = _byte_class(bytes(range(33)) + b"\xc2\xe1\xe2\xe3")


def _supports_word_splitting(config: dict) -> bool:
    """Return whether this is a byte-level tokenizer whose tokens never cross a ``_find_piece_starts`` boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["model"].get("dropout")
    )


def _find_piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that must start a token: the last space before a word, and punctuation after a letter."""
    is_start = np.zeros(len(data), bool)
    is_start[:-1] = _SEPARATOR.take(data[:-1]) & ~_MAY_BE_SPACE.take(data[1:])
    is_start[offsets[offsets > 0] - 1] = False
    is_start[1:] |= _LETTER.take(data[:-1]) & _PUNCTUATION.take(data[1:])
    return is_start


class TextEncoder:
    """Encodes texts to the same ids as the tokenizer, without padding, truncating or inserting special tokens.

    A byte-level tokenizer encodes each word independently, so texts are split into words, only cache misses are
    tokenized, and the ids are gathered with Arrow, which is many times faster. A text is tokenized unsplit if it
    contains one of the tokenizer's added tokens, or if the tokenizer does not support word splitting.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _supports_word_splitting(json.loads(tokenizer_json))
        self._added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())
        self.vocabulary_size: int = self._tokenizer.get_vocab_size()

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        utf8_texts = [text.encode() for text in texts]
        data = np.frombuffer(b"".join(utf8_texts), np.uint8)
        offsets = np.cumsum([0, *map(len, utf8_texts)])
        is_start = (
            _find_piece_starts(data, offsets)
            if self._by_words
            else np.zeros(len(data), bool)
        )
        for text, start, end in zip(texts, offsets, offsets[1:], strict=False):
            if any(token in text for token in self._added_tokens):
                is_start[start:end] = False
        is_start[offsets[offsets < len(data)]] = True
        boundaries = np.append(np.flatnonzero(is_start), len(data))

        pieces = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        dict_encoded = pieces.dictionary_encode()
        packed_ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        _, offset_buf, id_buf = packed_ids.buffers()
        token_offsets = (
            np.frombuffer(offset_buf, np.int64, len(boundaries))[
                np.searchsorted(boundaries, offsets)
            ]
            // 4
        )
        return np.frombuffer(id_buf or b"", np.uint32, token_offsets[-1]), np.diff(
            token_offsets
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return packed token ids for distinct pieces. Caches the first pieces seen, which include the frequent ones.

        The cache uses Arrow arrays because a Python object per word takes several times the word's size in bytes.
        """
        match_indices = pc.index_in(self._known, value_set=pieces)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(pieces)), hit_indices)
        new_pieces = pieces.take(miss_indices)
        new_ids = self._tokenized(new_pieces)
        ids = pa.concat_arrays(
            [self._known_ids.filter(match_indices.is_valid()), new_ids]
        )
        if free_slots := MAX_CACHED_PIECES - len(self._known):
            to_cache = np.flatnonzero(
                pc.utf8_length(new_pieces).to_numpy() <= MAX_CACHED_PIECE_LENGTH
            )[:free_slots]
            self._known = pa.concat_arrays([self._known, new_pieces.take(to_cache)])
            self._known_ids = pa.concat_arrays(
                [self._known_ids, new_ids.take(to_cache)]
            )
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _tokenized(self, pieces: pa.Array) -> pa.Array:
        packed = [pa.array([], pa.large_binary())]
        for start in range(0, len(pieces), _PIECE_BATCH_SIZE):
            texts = pieces.slice(start, _PIECE_BATCH_SIZE).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            packed.append(
                pa.array(
                    [array("I", encoding.ids).tobytes() for encoding in encodings],
                    pa.large_binary(),
                )
            )
        return pa.concat_arrays(packed)
