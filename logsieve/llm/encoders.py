"""Runs public tokenizers over batches of texts inside Spark tasks.

Most words in a corpus are repeats. When a tokenizer's tokens cannot span word boundaries, each
distinct word is tokenized once and cached, which gives exactly the same ids as tokenizing the full
text.
"""

import json
import os
from collections.abc import Callable, Iterable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logsieve.llm.arrays import as_binaries, as_lists, from_binaries, list_lengths
from logsieve.llm.words import lookup_indices

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"

_ID_LISTS = pa.list_(pa.uint32())
_MAX_CACHE_BYTES = 64 * 2**20
_WORDS_PER_CALL = 1024
# Texts are split into words before these characters.
_SPACES, _STOPS = " \n", ",."
# The symbols that represent a space in byte-level and SentencePiece vocabularies, respectively.
_SPACE_SYMBOL = "Ġ"
_SPACE_PIECE = "\N{LOWER ONE EIGHTH BLOCK}"

# A mask selecting words, and the function that encodes those words into lists of token ids.
_Route = tuple[np.ndarray, Callable[[pa.Array], pa.Array]]


def tokenizer_path(path: str | None, default: str) -> Path:
    """Return the local `path` if given, otherwise the `default` file in `$TOKENIZER_DIR`."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default))


class Encoder:
    """Caching tokenizer wrapper. `by_word` indicates that words can be encoded independently."""

    def __init__(self, by_word: bool):
        self._by_word = by_word
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the token count of each text."""
        data, sizes = from_binaries(texts)
        text_offsets = np.append(0, np.cumsum(sizes))
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[_word_starts(data)] = True
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = (
            as_binaries(data, np.diff(word_offsets))
            .view(pa.string())
            .dictionary_encode()
        )
        ids = self._ids_of(words.dictionary).take(words.indices)
        token_offsets = np.append(0, np.cumsum(list_lengths(ids)))
        return ids.flatten().to_numpy(), np.diff(
            token_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def spellings(self) -> pa.Array:
        """Return the bytes of each token, indexed by token id."""
        raise NotImplementedError

    def _routes(self, words: pa.Array) -> Iterable[_Route]:
        """Return the (mask, encode function) pairs to use for uncached words."""
        raise NotImplementedError

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_indices = lookup_indices(words, self._words)
        cache_misses = np.flatnonzero(cache_indices < 0)
        for mask, encode in self._routes(words.take(cache_misses)):
            word_indices = cache_misses[mask]
            cache_indices[word_indices] = len(self._words) + np.arange(
                len(word_indices)
            )
            new_words = words.take(word_indices)
            chunks = (
                new_words.slice(i, _WORDS_PER_CALL)
                for i in range(0, len(new_words), _WORDS_PER_CALL)
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, *map(encode, chunks)])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], _ID_LISTS)


class ByteLevelEncoder(Encoder):
    """Encoder for the `tokenizers` library. With `plain`, special tokens are treated as text."""

    def __init__(self, config_json: str, by_word: bool, plain: bool = False):
        super().__init__(by_word)
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain
        vocab = self._tokenizer.get_vocab()
        self._opens_word = np.zeros(max(vocab.values()) + 1, bool)
        word_start_ids = [
            token_id
            for token, token_id in vocab.items()
            if token.startswith(_SPACE_SYMBOL)
        ]
        self._opens_word[word_start_ids] = True

    @classmethod
    def factory(cls, path: Path, plain: bool = False) -> Callable[[], Encoder]:
        """Return a factory that embeds the file's contents, so executors do not need the file."""
        config_json = path.read_text(encoding="utf-8")
        return partial(
            cls, config_json, _keeps_words_apart(json.loads(config_json)), plain
        )

    def spellings(self) -> pa.Array:
        # Visible bytes map to themselves, and the rest map to code points starting at U+0100.
        remapped_bytes = (
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        )
        byte_decoder = dict(enumerate(remapped_bytes, 0x100))
        tokens = map(self._tokenizer.id_to_token, range(len(self._opens_word)))
        decoded = ((token or "").translate(byte_decoder) for token in tokens)
        return pa.array(
            [token.encode("latin-1", "replace") for token in decoded], pa.binary()
        )

    def _routes(self, words: pa.Array) -> Iterable[_Route]:
        only_letters = pc.match_substring_regex(words, r"^ \pL+$")
        can_concat = only_letters.to_numpy(zero_copy_only=False) & self._by_word
        return (can_concat, self._encode_joined), (~can_concat, self._encode_each)

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode space-prefixed alphabetic words as a single string, which is twice as fast."""
        (ids,) = self._ask_tokenizer([from_binaries(words)[0].tobytes().decode()])
        ids = np.array(ids, np.uint32)
        return as_lists(
            ids, np.diff(np.flatnonzero(self._opens_word[ids]), append=len(ids))
        )

    def _encode_each(self, words: pa.Array) -> pa.Array:
        return pa.array(self._ask_tokenizer(words.to_pylist()), _ID_LISTS)

    def _ask_tokenizer(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class SentencePieceEncoder(Encoder):
    """Encoder for SentencePiece, which prepends a space. Inputs must already include that space."""

    def __init__(self, model: bytes, by_word: bool):
        super().__init__(by_word)
        self._processor = SentencePieceProcessor(model_proto=model)
        # Each word is encoded after a newline so that the prepended space does not attach to it.
        self._lead = self._processor.encode("\n")

    @classmethod
    def factory(cls, path: Path) -> Callable[[], Encoder]:
        """Return a factory that embeds the file's contents, so executors do not need the file."""
        model = path.read_bytes()
        return partial(cls, model, cls(model, by_word=False)._keeps_words_apart())

    def spellings(self) -> pa.Array:
        def decode_token(token_id: int) -> bytes:
            piece = self._processor.id_to_piece(token_id)
            if self._processor.is_byte(token_id):
                return bytes.fromhex(piece[3:-1])
            return piece.replace(_SPACE_PIECE, " ").encode()

        return pa.array(
            map(decode_token, range(self._processor.get_piece_size())), pa.binary()
        )

    def _keeps_words_apart(self) -> bool:
        """Return whether a newline is always its own piece and no piece spans a word boundary."""
        pieces = self.spellings().to_pylist()
        delimited_pieces = np.frombuffer(b"\0\0".join([b"", *pieces]), np.uint8)
        return (
            b"".join(pieces[token_id] for token_id in self._lead) == b" \n"
            and all(piece == b"\n" or b"\n" not in piece for piece in pieces)
            and not len(_word_starts(delimited_pieces))
        )

    def _routes(self, words: pa.Array) -> Iterable[_Route]:
        return [(np.ones(len(words), bool), self._encode_each)]

    def _encode_each(self, words: pa.Array) -> pa.Array:
        if self._by_word:
            texts, prefix_length = ["\n" + word for word in words.to_pylist()], len(
                self._lead
            )
        else:
            texts, prefix_length = [
                text.removeprefix(" ") for text in words.to_pylist()
            ], 0
        encoded = self._processor.encode(texts, num_threads=1)
        return pa.array([ids[prefix_length:] for ids in encoded], _ID_LISTS)


def _keeps_words_apart(config: dict) -> bool:
    """Return whether the words delimited by `_word_starts` can be encoded independently.

    This holds for the plain byte-level pre-tokenizer, unless an added token spans a word boundary.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and _SPACE_SYMBOL in config["model"]["vocab"]
        and not any(
            set(token["content"]) & set(_SPACES + _STOPS)
            or any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            for token in config.get("added_tokens", [])
        )
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return the offsets of word boundaries in UTF-8 bytes.

    A boundary is a space or newline after a visible character, or a comma or period after a letter.
    Only ASCII and two-byte characters from U+00C0 up are recognized. Missing a boundary is safe.
    """
    offsets = np.flatnonzero(data[2:] <= max((_SPACES + _STOPS).encode())) + 2
    byte = data[offsets]
    prev_byte = data[offsets - 1]
    lead_byte = data[offsets - 2]
    after_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    after_letter = (prev_byte | 0x20 >= ord("a")) & (prev_byte | 0x20 <= ord("z"))
    is_space, is_punctuation = (
        np.isin(byte, list(chars.encode())) for chars in (_SPACES, _STOPS)
    )
    return offsets[(is_space & after_visible) | (is_punctuation & after_letter)]
