"""Byte-pair encoding and decoding with a trie of the distinct words.

A word's encoding is fixed by one token per prefix: the last token of that
prefix's own encoding.  Words with a common beginning therefore share the
tokens of that beginning.  The distinct words of a batch are laid out as a
trie in depth-first order (sorted, so each word branches off the one before),
and the walk keeps the last-token state of every prefix on the current path:
a prefix that a thousand words share is encoded once.

A token may end a prefix if it can stand beside the last token of what comes
before it, that is, if merging by rank never joins symbols across the two.
Exactly one token qualifies, so no merge queue is needed.  The tokens that end a
prefix are found with one step for each character, in an automaton of all tokens.

Null texts count as empty: no tokens, and an empty decoded text.  Texts may be
of any length; a word of any length is encoded in time linear in its length.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer


#: Words whose encodings a task keeps; beyond it the memory is emptied and filled again.
CACHED_WORDS = 400_000
#: Characters of text whose words form one trie.
GROUP_CHARACTERS = 4_000_000
#: Characters below this one need no canonical composition and have simple lower-case forms.
SIMPLE = "ɐ"
SPACES = regex.compile(r"[\t-\r \x85\xa0  -     　]+")


def tokenizer_definition(path: str) -> str:
    """The text of a tokenizer file, to be sent to the tasks (a few MB)."""
    return Path(path).read_text(encoding="utf-8")


class _Ending(dict):
    """The longest end of a prefix that begins a token, and the tokens that end with the prefix, longest first.

    Its entries lead on by the next character; each is made when a word first needs it.
    """

    __slots__ = ("text", "inner", "final", "encoder")

    def __init__(self, text: str, encoder: WordEncoder) -> None:
        self.text, self.encoder = text, encoder
        ends = [text[i:] for i in range(len(text))]
        self.inner, self.final = ([(found[e], len(e)) for e in ends if e in found] for found in (encoder.inner, encoder.final))

    def __missing__(self, character: str) -> _Ending:
        endings, text = self.encoder.endings, self.text + character
        while text not in endings:
            text = text[1:]
        self[character] = endings[text] = endings[text] or _Ending(text, self.encoder)
        return self[character]


class WordEncoder:
    """Encodes texts with a BPE vocabulary whose words end in a marked symbol."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        self._library = Tokenizer.from_str(definition)
        self._pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        vocab: dict[str, int] = model["vocab"]
        self.tokens = {i: s for s, i in vocab.items()}
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens.update({i: s for s, i in self._special.items()})
        self._packed = {i: i.to_bytes(4, "little") for i in self.tokens}
        self._split_special = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")") if self._special else None
        self.inner = {s: i for s, i in vocab.items() if not s.endswith(suffix)}
        self.final = {s[: -len(suffix)]: i for s, i in vocab.items() if s.endswith(suffix) and s != suffix}
        self.endings: dict[str, _Ending | None] = {s[:n]: None for found in (self.inner, self.final) for s in found for n in range(len(s) + 1)}
        self._rank: dict[tuple[int, int], int] = {}
        self._made_of: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]):
            pair = vocab[left], vocab[right]
            self._rank[pair] = rank
            self._made_of.setdefault(vocab[left + right], (rank, *pair))
        self._beside: dict[int, bool] = {}
        # the printable Latin-1 characters stand for their own bytes, the symbols of the others follow from 256 on
        others = [b for b in range(256) if not (33 <= b < 127 or 161 <= b < 173 or 174 <= b)]
        self._symbols = {b: chr(256 + n) for n, b in enumerate(others)}
        self._cache: dict[str, bytes] = {}

    def _can_stand_beside(self, left: int, right: int) -> bool:
        """Whether merging the symbols of both tokens by rank yields just these two.

        The merges are undone from the latest back; at each point the symbols
        that meet at the border must not have a merge that came earlier.
        """
        before = len(self._rank)
        while True:
            if self._rank.get((left, right), before) < before:
                return False
            rank_l, _, inner_l = self._made_of.get(left, (-1, 0, 0))
            rank_r, inner_r, _ = self._made_of.get(right, (-1, 0, 0))
            if rank_l < 0 and rank_r < 0:
                return True
            if rank_l > rank_r:
                before, left = rank_l, inner_l
            else:  # of equal merges the left one comes first, so a merge across the border would too
                before, right = rank_r + 1, inner_r

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """The token ids of each word, by one depth-first walk over the trie of ``words``."""
        encoded: dict[str, bytes] = {}
        packed = self._packed
        beside = self._beside
        last, start, endings = [0], [0], [_Ending("", self)]  # by prefix length: the last token, where it begins, and what the prefix ends with
        before = ""
        for word in sorted(words):
            end = len(word)
            shared, most = 0, min(len(last), end) - 1
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :], start[shared + 1 :], endings[shared + 1 :]
            ending = endings[shared]
            for i in range(shared + 1, end + 1):
                ending = ending[word[i - 1]]
                for token, length in ending.final if i == end else ending.inner:
                    j = i - length
                    if not j:
                        break
                    pair = last[j] << 32 | token
                    fits = beside.get(pair)
                    if fits is None:
                        fits = beside[pair] = self._can_stand_beside(last[j], token)
                    if fits:
                        break
                else:
                    raise ValueError(f"the vocabulary lacks a symbol of {word!r}")
                last.append(token)
                start.append(j)
                endings.append(ending)
            ids, i = [], end
            while i:
                ids.append(packed[last[i]])
                i = start[i]
            ids.reverse()
            encoded[word] = b"".join(ids)
            last.pop()  # its token closes a word, so no longer word shares it
            start.pop()
            endings.pop()
            before = word
        return encoded

    def _pieces(self, chunk: str) -> list[str]:
        """The words of a text without white space, as the vocabulary's byte symbols."""
        if not chunk.isascii() and max(chunk) >= SIMPLE:
            normal = self._library.normalizer.normalize_str(chunk)
            return [piece for piece, _ in self._library.pre_tokenizer.pre_tokenize_str(normal)]
        lowered = chunk.lower()
        pieces = [lowered] if lowered.isalpha() else self._pattern.findall(lowered)  # letters in a row are one word
        if chunk.isascii() and chunk.isprintable():
            return pieces
        return [piece.encode().decode("latin-1").translate(self._symbols) for piece in pieces]

    def _learn(self, chunks: set[str]) -> None:
        """Put the encodings of new ``chunks`` (texts without white space) into the cache."""
        pieces = {chunk: self._pieces(chunk) for chunk in chunks}
        encoded = self.encode_words({piece for found in pieces.values() for piece in found})
        for chunk, found in pieces.items():
            self._cache[chunk] = encoded[found[0]] if len(found) == 1 else b"".join([encoded[piece] for piece in found])

    def _chunks(self, text: str) -> list[str]:
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to str.split, but not to the vocabulary
            return [c for c in SPACES.split(text) if c]
        return text.split()

    def _parts(self, text: str | None) -> list[tuple[bytes, list[str]]]:
        """The special tokens of ``text`` and what stands between them, in order."""
        if not text:
            return []
        if self._split_special is None or not any(s in text for s in self._special):
            return [(b"", self._chunks(text))]
        return [
            (self._packed[self._special[part]], []) if part in self._special else (b"", self._chunks(part))
            for part in self._split_special.split(text)
        ]

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        group: list[list[tuple[bytes, list[str]]]] = []
        size = 0
        for n, text in enumerate(texts, 1):
            group.append(self._parts(text))
            size += len(text or "")
            if size < GROUP_CHARACTERS and n < len(texts):
                continue
            if len(self._cache) > CACHED_WORDS:
                self._cache.clear()
                self._beside.clear()
            missing = {chunk for parts in group for _, chunks in parts for chunk in chunks} - self._cache.keys()
            self._learn(missing)
            cached = self._cache.__getitem__
            out += [b"".join([special or b"".join(map(cached, chunks)) for special, chunks in parts]) for parts in group]
            group, size = [], 0
        return out

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``: their tokens, joined by spaces, as this vocabulary has no decoder of its own."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """One encoder for each definition and Python worker, so that tasks share what was learnt."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]


def _portions(batches: Iterator[pd.Series]) -> Iterator[list[str | None]]:
    """The texts of all batches in portions of limited size, so that a worker never holds a whole batch's tokens."""
    for batch in batches:
        held, size = [], 0
        for text in batch:
            held.append(text)
            size += len(text or "")
            if size >= GROUP_CHARACTERS:
                yield held
                held, size = [], 0
        yield held


def encode(text: Column, definition: str) -> Column:
    """The token ids of ``text`` as an array of integers; null counts as the empty text."""

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(definition)
        for texts in _portions(batches):
            yield pd.Series([np.frombuffer(x, "<i4") for x in encoder.encode_batch(texts)], dtype=object)

    return ids(text)


def decode(ids: Column, definition: str) -> Column:
    """The text of an array of token ids; null counts as no ids."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(definition)
        for batch in batches:
            yield pd.Series([encoder.decode(np.asarray([] if x is None else x, "<u4").tobytes()) for x in batch], dtype=object)

    return text(ids)


def tokenise(text: Column, definition: str, with_ids: bool = True) -> Column:
    """Encode and decode ``text``: a struct of the token count, the SHA-256 of ids and decoded text, and the ids.

    The digests tell whether two runs or two tokenizers agree; for that, the ids can be left out.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids)
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(definition)
        for texts in _portions(batches):
            encoded = encoder.encode_batch(texts)
            found = pd.DataFrame(
                {
                    "n_tokens": [len(x) // 4 for x in encoded],
                    "ids_sha256": [hashlib.sha256(x).hexdigest() for x in encoded],
                    "decoded_sha256": [hashlib.sha256(encoder.decode(x).encode()).hexdigest() for x in encoded],
                }
            )
            yield found.assign(ids=pd.Series([np.frombuffer(x, "<i4") for x in encoded], dtype=object)) if with_ids else found

    return digests(text)


def encode_documents(docs: DataFrame, tokenizer_file: str, with_ids: bool = True) -> DataFrame:
    """Token count, digests and ids of every document of ``docs`` (doc_id, text, ...); one row for each row."""
    definition = tokenizer_definition(tokenizer_file)
    found = docs.select("doc_id", tokenise(F.col("text"), definition, with_ids).alias("_tokens"))
    return found.select("doc_id", "_tokens.*")
