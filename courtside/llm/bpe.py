"""Byte-pair encoding of whole texts with a tokenizer file, and decoding.

The file is a `tokenizers` JSON file of a BPE model with word ends: text is brought to NFC and
lower case, split into letters, single digits and other marks, and merged inside each piece.

Encoding does not replay merges. An Aho-Corasick automaton finds the longest token at every
place of a piece; a walk from left to right takes it if it is compatible with the token before,
else the next shorter one, and steps back when none fits. Two tokens are compatible if the
merges would leave them apart. A place that failed once is not entered again, so the work is
linear in the length of the piece. No piece spans white space, so each distinct word is encoded
once and then looked up.

Decoding copies each token's text out of one table of bytes by offsets. As the file has no
decoder, tokens are joined by one space.

A null text counts as empty: it has no ids and decodes to an empty text.
"""

from __future__ import annotations

import json
import struct
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from courtside.llm.text import map_texts

#: What the file's split rule keeps, on lower-case text.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
WORD_END = "</w>"
#: Words whose ids a worker process remembers; rarer ones are encoded anew each time.
REMEMBERED_WORDS = 400_000
REMEMBERED_PAIRS = 1_000_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class WordIds(dict):
    """Maps a word (UTF-8 bytes without white space) to its ids, packed as 32-bit integers.

    It applies the file's normaliser and split rule and its special tokens, and leaves the
    pieces to `encode_piece`, which gets a piece's bytes.
    """

    def __init__(self, specification: str, encode_piece: Callable[[bytes], list[int]]):
        super().__init__()
        self._encode_piece = encode_piece
        self._special = {t["content"]: t["id"] for t in json.loads(specification)["added_tokens"]}
        self._pieces: dict[str, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isascii() and text.isalpha():
            packed = self._piece(text.lower())
        elif any(s in text for s in self._special):
            parts = regex.split("(" + "|".join(map(regex.escape, self._special)) + ")", text)
            packed = b"".join(np.array([self._special[p]], "<u4").tobytes() if p in self._special else self._plain(p) for p in parts)
        else:
            packed = self._plain(text)
        if len(self) < REMEMBERED_WORDS:
            self[word] = packed
        return packed

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self._piece, PIECES.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())))

    def _piece(self, piece: str) -> bytes:
        packed = self._pieces.get(piece)
        if packed is None:
            ids = self._encode_piece(piece.encode())
            packed = struct.pack(f"<{len(ids)}I", *ids)
            if len(self._pieces) < REMEMBERED_WORDS:
                self._pieces[piece] = packed
        return packed

    def encode(self, text: bytes | None) -> bytes:
        """The packed ids of a whole text."""
        return b"".join(map(self.__getitem__, (text or b"").split()))


class PairEncoder:
    """The merges of a tokenizer file as an automaton and a compatibility table."""

    def __init__(self, specification: str):
        tokenizer = json.loads(specification)
        vocabulary: dict[str, int] = tokenizer["model"]["vocab"]
        specials = {t["content"] for t in tokenizer["added_tokens"]}
        # One character for each byte, and another one for a byte that ends a piece.
        plain = {letter: chr(b) for b, letter in enumerate(byte_letters())}

        def key(token: str) -> str:
            ends = token.endswith(WORD_END)
            text = "".join(plain[c] for c in (token.removesuffix(WORD_END) if ends else token))
            return text[:-1] + chr(ord(text[-1]) + 256) if ends else text

        self._ids = {key(t): i for t, i in vocabulary.items() if t not in specials}
        self._size = {i: len(t) for t, i in self._ids.items()}
        self._text = {i: t for t, i in self._ids.items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in tokenizer["model"]["merges"]]
        self._merged = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(merges)}
        #: How a token came about: the merge's rank and its two parts.
        self._parts = {made: (rank, *pair) for pair, (rank, made) in self._merged.items()}
        self._shorter: dict[int, int | None] = {}
        self._apart: dict[tuple[int, int], bool] = {}
        self._whole: dict[int, bool] = {}
        self._automaton = ahocorasick.Automaton()
        for text, i in self._ids.items():
            self._automaton.add_word(text, i)
        self._automaton.make_automaton()

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece by longest matches, compatibility and stepping back."""
        text = piece.decode("latin-1")
        text = text[:-1] + chr(ord(text[-1]) + 256)
        whole = self._ids.get(text)
        if whole is not None and self._reachable(whole):
            return [whole]
        size, apart, shorter = self._size, self._apart, self._shorter
        length = len(text)
        longest = [0] * length
        for end, token in self._automaton.iter(text):
            longest[end + 1 - size[token]] = token  # later ends are longer
        failed: set[int] = set()
        found: list[int] = []
        at, token, before = 0, longest[0], None
        while True:
            end = at + size[token]
            if end not in failed:
                fits = before is None or apart.get((before, token))
                if fits is None:
                    fits = self._compatible(before, token)
                if fits:
                    found.append(token)
                    if end == length:
                        return found
                    at, before, token = end, token, longest[end]
                    continue
            token = shorter[token] if token in shorter else self._next_shorter(token)
            while token is None:
                failed.add(at)
                last = found.pop()
                at -= size[last]
                before = found[-1] if found else None
                token = self._next_shorter(last)

    def _reachable(self, token: int) -> bool:
        """Whether merging the token's own characters gives the token: its parts must be compatible up to its merge."""
        known = self._whole.get(token)
        if known is None:
            made = self._parts.get(token)
            known = self._whole[token] = made is None or (self._reachable(made[1]) and self._reachable(made[2]) and self._stays_apart(made[1], made[2], made[0]))
        return known

    def _next_shorter(self, token: int) -> int | None:
        if token not in self._shorter:
            text = self._text[token]
            self._shorter[token] = next((self._ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self._ids), None)
        return self._shorter[token]

    def _compatible(self, left: int, right: int) -> bool:
        if len(self._apart) >= REMEMBERED_PAIRS:
            self._apart.clear()
        known = self._apart[left, right] = self._stays_apart(left, right, len(self._merged))
        return known

    def _stays_apart(self, left: int, right: int, limit: int) -> bool:
        """Whether no merge ranked before `limit` joins characters across the border of two tokens.

        Undo the later of the two tokens' last merges, again and again. The pieces then at the
        border existed side by side until that merge, so a merge of them with a lower rank would
        have come first. At equal ranks the left one comes first.
        """
        while True:
            joined = self._merged.get((left, right))
            if joined is not None and joined[0] < limit:
                return False
            a, b = self._parts.get(left), self._parts.get(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and a[0] > b[0]):
                limit, left = a[0], a[2]
            else:
                limit, right = b[0] + 1, b[1]


class Decoder:
    """All tokens' texts in one table of bytes."""

    def __init__(self, specification: str):
        tokenizer = json.loads(specification)
        names = {i: t for t, i in tokenizer["model"]["vocab"].items()} | {t["id"]: t["content"] for t in tokenizer["added_tokens"]}
        pieces = [f"{names.get(i, '')} ".encode() for i in range(max(names) + 1)]
        self._table = np.frombuffer(b"".join(pieces), np.uint8)
        self._offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' texts, joined by one space."""
        if not len(ids):
            return b""
        starts = self._offsets[ids]
        sizes = self._offsets[ids + 1] - starts
        ends = np.cumsum(sizes)
        return self._table[np.arange(ends[-1] - 1) + np.repeat(starts - ends + sizes, sizes)[:-1]].tobytes()


@lru_cache(maxsize=2)
def coder(specification: str) -> tuple[WordIds, Decoder]:
    """Encoder and decoder of a tokenizer file's content, made once in each process."""
    return WordIds(specification, PairEncoder(specification).encode_piece), Decoder(specification)


def read_specification(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def int_lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *arrays]).astype(np.int32)))


def encode_and_decode(docs: DataFrame, keep: list[str], tokenizer_file: str) -> DataFrame:
    """The columns `keep`, the ids of each whole text, and the text that they decode to.

    `tokenizer_file` is read on the driver and sent along, so executors need no copy of it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_specification(tokenizer_file))

    def start():
        words, decoder = coder(shared.value)

        def columns(texts):
            ids = [np.frombuffer(words.encode(t), "<u4") for t in texts]
            return [int_lists(ids), [decoder.decode(i).decode() for i in ids]]

        return columns

    return map_texts(docs, keep, "ids array<int>, decoded string", start)
