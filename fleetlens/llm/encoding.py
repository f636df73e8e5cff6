"""Encode whole texts with a byte-level tokenizer file, remembering the ids of words seen before."""

from __future__ import annotations

import codecs
import os
import re
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from fleetlens.llm.textbytes import slices

#: Words and other pieces in the newer of the two tables a process remembers (about 150 bytes each).
REMEMBERED_WORDS = 250_000
#: Bytes of text whose words are looked up together.
TOGETHER_BYTES = 8 << 20
_WHITE = r"[\s\x0B\x1C-\x1F\x85\p{Z}]"
#: A space between white space and no further letter is split differently inside a run.
_INSIDE_RUN = rf"{_WHITE} (?:{_WHITE}|$)"


#: Where byte-level tokenizers cut a text before they merge bytes.
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for ASCII, which takes half the time.
_ASCII_PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
#: Their alphabet: printable bytes stand for themselves, the others follow from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CODES = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_ALPHABET = "".join(chr(_BYTE_CODES.get(b, b)) for b in range(256))


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder(dict):
    """Maps the pieces that a text is cut into to their ids, as little-endian 32-bit integers.

    Byte-level tokenizers cut a text before each single space, so the ids of a text are those
    of its space-led words one after another. Texts with longer runs of white space are
    encoded whole, and so are texts with strings of special tokens, unless ``plain_specials``
    makes these ordinary text.

    Once full, the table becomes the older one, and the older one before it is dropped. Pieces
    still in use move back, so frequent ones stay.
    """

    def __init__(self, path: str, plain_specials: bool = False):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = plain_specials
        self._specials = () if plain_specials else tuple(t.content for t in self._tokenizer.get_added_tokens_decoder().values())
        self._model = self._tokenizer.model
        self._older: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return _pack(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self._older = dict(self)
            self.clear()
        ids = self[piece] = self._older.get(piece) or self._merge(piece)
        return ids

    def _merge(self, piece: str) -> bytes:
        return _pack([token.id for token in self._model.tokenize(codecs.charmap_decode(piece.encode(), "strict", _ALPHABET)[0])])

    def _word(self, word: str) -> bytes:
        """Ids of a word with the space before it."""
        if word.isalpha():  # never cut further
            return self[" " + word]
        return b"".join(map(self.__getitem__, (_ASCII_PIECE if word.isascii() else _PIECE).findall(" " + word)))

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; null is empty."""
        return next(self.encode_all(pa.array([text], pa.string())))

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, in order. Among texts encoded together, each distinct word is looked up once."""
        for part in slices(pa.record_batch([texts], ["text"]), "text", TOGETHER_BYTES):
            yield from self._encode_together(part.column("text").fill_null(""))

    def _encode_together(self, texts: pa.Array) -> Iterator[bytes]:
        whole = pc.match_substring_regex(texts, _INSIDE_RUN)
        for special in self._specials:
            whole = pc.or_(whole, pc.match_substring(texts, special))
        words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        starts = words.offsets.to_numpy()
        # No space leads the first word of a text. Texts encoded whole count as one such word.
        led = np.ones(len(words.values), bool)
        led[starts[:-1]] = False
        first = pc.if_else(whole, texts, words.values.take(pa.array(starts[:-1])))
        coded = words.values.filter(pa.array(led)).dictionary_encode()
        ids = list(map(self._word, coded.dictionary.to_numpy(zero_copy_only=False).tolist()))
        which = np.empty(len(led), np.int64)
        which[led] = coded.indices.to_numpy()
        which[~led] = np.arange(len(ids), len(ids) + len(first))
        ids += map(self.whole, first.to_pylist())
        _, ends, data = pa.array(ids, pa.large_binary()).take(pa.array(which)).buffers()
        ends = np.frombuffer(ends, np.int64)[starts].tolist()
        data = memoryview(data or b"")
        return (bytes(data[a:b]) for a, b in zip(ends, ends[1:]))


def narrow_ids(ids: bytes, id_bytes: int) -> np.ndarray:
    """Ids of 32 bits as ids of ``id_bytes`` bytes; raises ValueError if one does not fit."""
    wide = np.frombuffer(ids, "<u4")
    if len(wide) and int(wide.max()) >> 8 * id_bytes:
        raise ValueError(f"token id {wide.max()} does not fit in {id_bytes} bytes")
    return wide.astype(f"<u{id_bytes}")


@cache
def word_encoder(path: str, plain_specials: bool = False) -> WordEncoder:
    """One encoder for each process, tokenizer file and treatment of special tokens."""
    return WordEncoder(path, plain_specials)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
