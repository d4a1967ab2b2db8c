"""Byte-pair encoding of many words at once with NumPy."""

from __future__ import annotations

import json
import unicodedata
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import regex
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from meterstream.llm.text_arrays import hash_spans

if TYPE_CHECKING:
    from meterstream.llm.lexicon import Lexicon

_LETTER, _NUMBER, _SPACE, _OTHER = range(4)
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
_NONE = np.int64(1) << 40


class HashTable:
    """A fixed map from non-negative 64-bit keys to values, looked up for whole arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(len(keys) * 3).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.values = np.zeros(1 << self.bits, dtype=np.int64)
        left, at = np.arange(len(keys)), self._slots(keys)
        while len(left):
            free = self.keys[at] < 0
            self.keys[at[free]] = keys[left[free]]
            placed = self.keys[at] == keys[left]
            self.values[at[placed]] = values[left[placed]]
            left, at = left[~placed], (at[~placed] + 1) & (len(self.keys) - 1)

    @classmethod
    def stored(cls, keys: np.ndarray, values: np.ndarray) -> HashTable:
        """A table whose ``keys`` and ``values`` were taken from another."""
        table = cls.__new__(cls)
        table.keys, table.values, table.bits = keys, values, len(keys).bit_length() - 1
        return table

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, keys: np.ndarray, missing: int) -> np.ndarray:
        """The value of each key, or ``missing``."""
        at = self._slots(keys)
        held = self.keys[at]
        out = np.where(held == keys, self.values[at], missing)
        left = np.flatnonzero((held != keys) & (held >= 0))
        while len(left):
            at[left] = (at[left] + 1) & (len(self.keys) - 1)
            held = self.keys[at[left]]
            found = held == keys[left]
            out[left[found]] = self.values[at[left[found]]]
            left = left[~found & (held >= 0)]
        return out


class BytePairs:
    """The merges of a byte-level tokenizer file, applied exactly.

    ``word_end`` is the mark that the vocabulary adds to a word's last symbol,
    if any. Special tokens are in ``special``, by their text.
    """

    def __init__(self, path: str):
        file = json.loads(Path(path).read_text(encoding="utf-8"))
        model = file["model"]
        self.word_end = model["end_of_word_suffix"] or ""
        self.special = {token["content"]: token["id"] for token in file["added_tokens"]}
        vocabulary = model["vocab"]
        self.tokens = [b""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for text, number in [*vocabulary.items(), *self.special.items()]:
            self.tokens[number] = text.encode("utf-8")
        letters = _byte_letters()
        self.inner = np.array([vocabulary.get(c, -1) for c in letters])
        self.last = np.array([vocabulary.get(c + self.word_end, -1) for c in letters])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, merged = (np.array([vocabulary[x] for x in column], dtype=np.int64) for column in (*zip(*pairs), ["".join(p) for p in pairs]))
        self.merged = merged
        keys, first = np.unique(left << 20 | right, return_index=True)
        self.ranks = HashTable(keys, first)
        self.classes = character_classes()
        self.known: dict[int, bytes] = {}

    def encode(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each word; words are never empty.

        In every round each word merges its pair of the lowest rank, wherever it occurs, from left to right.
        """
        lengths = np.array([len(w) for w in words])
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        ids, owner = self.inner[data], np.repeat(np.arange(len(words)), lengths)
        ends = np.cumsum(lengths)
        ids[ends - 1] = self.last[data[ends - 1]]
        done = []
        while len(ids):
            rank = np.full(len(ids), _NONE)
            rank[:-1] = np.where(owner[:-1] == owner[1:], self.ranks.get(ids[:-1] << 20 | ids[1:], _NONE), _NONE)
            begins = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            sizes = np.diff(np.append(begins, len(ids)))
            lowest = np.repeat(np.minimum.reduceat(rank, begins), sizes)
            over = lowest == _NONE
            if over.any():
                done.append((owner[over], ids[over]))
                ids, owner, rank, lowest = (x[~over] for x in (ids, owner, rank, lowest))
            hit = rank == lowest
            where = np.arange(len(hit))
            hit &= (where - np.maximum.accumulate(np.where(hit, -1, where))) % 2 == 1  # of overlapping pairs, every second one
            ids[hit] = self.merged[rank[hit]]
            keep = np.ones(len(ids), dtype=bool)
            keep[1:] = ~hit[:-1]
            ids, owner = ids[keep], owner[keep]
        owner, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return np.split(ids[order].astype("<u4"), np.cumsum(np.bincount(owner, minlength=len(words)))[:-1])


def _byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def character_classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point, as the tokenizers library sees it."""
    classes = np.full(0x110000, _OTHER, dtype=np.uint8)
    blocks = ["".join(map(chr, range(a, a + 2048))) for a in range(0, 0x110000, 2048) if a != 0xD800]
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        split = Split(Regex(pattern), "removed", invert=True)
        for run, _ in (run for block in blocks for run in split.pre_tokenize_str(block)):
            classes[ord(run[0]) : ord(run[-1]) + 1] = kind
    return classes


class Words:
    """The words that a tokenizer divides many texts into, numbered by kind.

    ``kinds`` has the number of each word in order, ``counts`` the words of
    each text, and ``hashes`` a 64-bit hash for each number. With ``spaces``,
    white space belongs to words, as in " a"; without, it only divides them,
    and each digit is a word. ``classes`` is from ``character_classes``.
    """

    def __init__(self, texts: list[str], spaces: bool, classes: np.ndarray):
        self.joined = "".join(texts)
        ends = np.cumsum([len(t) for t in texts])
        points = np.frombuffer((self.joined + "\0\0").encode("utf-32-le"), dtype="<u4")
        starts, stops = _divided(points[:-2], ends, spaces, classes)
        self.counts = np.diff(np.searchsorted(starts, ends), prepend=0)
        hashes = hash_spans(points.view(np.uint8), starts * 4, (stops - starts) * 4)
        self.hashes, first, self.kinds = np.unique(hashes, return_index=True, return_inverse=True)
        self.starts, self.stops, self.points = starts[first], stops[first], points

    def texts(self, numbers: np.ndarray) -> list[bytes]:
        """The words with these numbers, in UTF-8."""
        return [self.joined[a:b].encode("utf-8") for a, b in zip(self.starts[numbers].tolist(), self.stops[numbers].tolist())]


def _divided(points: np.ndarray, ends: np.ndarray, spaces: bool, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and stop.

    A word is a run of letters, of numbers or of other characters; 's, 't, 're,
    've, 'm, 'll and 'd are words where the mark stands alone before them. With
    ``spaces``, one space before a run belongs to it, and white space that is
    left over forms words of its own.
    """
    size = len(points)
    if not size:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    kind = np.append(classes[points], _OTHER)
    first = np.zeros(size + 1, dtype=bool)
    first[0] = first[ends] = True
    start = first.copy()
    start[1:size] |= kind[1:size] != kind[: size - 1]
    space = kind[:size] == _SPACE
    if spaces:
        last = space.copy()
        last[:-1] &= ~space[1:]
        last &= ~first[1:]  # the last white space before more text
        at = np.flatnonzero(last)
        start[at] = True
        start[at[points[at] == 32] + 1] = False
    else:
        start[:size] |= kind[:size] == _NUMBER
    marks = np.flatnonzero((points[:-1] == 39) & start[: size - 1] & (kind[1:size] == _LETTER) & ~first[1:size])
    for ending in _ENDINGS:
        inside = marks[marks + len(ending) < size]
        for k, letter in enumerate(ending, 1):
            inside = inside[(points[inside + k] == ord(letter)) & ~first[inside + k]]
        start[inside + 1] = False
        behind = inside + len(ending) + 1
        start[behind[kind[behind] == _LETTER]] = True
    start[size] = True
    at = np.flatnonzero(start)
    starts, stops = at[:-1], at[1:]
    if not spaces:
        kept = ~space[starts]
        starts, stops = starts[kept], stops[kept]
    return starts, stops


def lower_composed(text: str) -> str:
    """``text`` composed (NFC) and lower-cased character by character."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class Encoder:
    """Texts to the ids of a byte-pair tokenizer, as little-endian 32-bit numbers.

    A ``lexicon`` answers for the words it holds; all others are merged. The
    first ``MOST_KNOWN`` merged words are remembered with ``pairs``, which a
    Python worker keeps from one task to the next.
    """

    MOST_KNOWN = 300_000

    def __init__(self, pairs: BytePairs, lexicon: Lexicon | None = None):
        self.pairs, self.lexicon = pairs, lexicon
        self.special = regex.compile("(" + "|".join(map(regex.escape, pairs.special)) + ")") if pairs.special else None

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. Special tokens in a text get their own ids, as in the tokenizers library."""
        parts, counts = [], []
        for text in texts:
            own = self.special.split(text) if self.special and any(s in text for s in self.pairs.special) else [text]
            parts += own
            counts.append(len(own))
        special = {k: self.pairs.special[p] for k, p in enumerate(parts) if p in self.pairs.special}
        plain = ["" if k in special else p for k, p in enumerate(parts)]
        composed = bool(self.pairs.word_end)
        words = Words([lower_composed(p) for p in plain] if composed else plain, spaces=not composed, classes=self.pairs.classes)
        ids, kinds, at, encoded = self._ids(words), words.kinds.tolist(), 0, []
        for k, n in enumerate(words.counts.tolist()):
            encoded.append(special[k].to_bytes(4, "little") if k in special else b"".join([ids[w] for w in kinds[at : at + n]]))
            at += n
        if len(parts) == len(texts):
            return encoded
        rest = iter(encoded)
        return [b"".join(next(rest) for _ in range(n)) for n in counts]

    def _ids(self, words: Words) -> list[bytes]:
        ids = self.lexicon.find(words) if self.lexicon else [None] * len(words.hashes)
        hashes = words.hashes.tolist()
        known, unseen = self.pairs.known, []
        for k, found in enumerate(ids):
            if found is None:
                ids[k] = known.get(hashes[k])
                if ids[k] is None:
                    unseen.append(k)
        if unseen:
            for k, merged in zip(unseen, self.pairs.encode(words.texts(np.array(unseen)))):
                ids[k] = merged.tobytes()
                if len(known) < self.MOST_KNOWN:
                    known[hashes[k]] = ids[k]
        return ids
