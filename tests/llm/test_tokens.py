"""Encoding and packing against the tokenizers library."""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterstream.llm.bpe import BytePairs, Encoder, Words, character_classes
from meterstream.llm.encoding import encoded_texts
from meterstream.llm.lexicon import Lexicon, compile_lexicon
from meterstream.llm.packing import _best_fits, pack_sizes, packed_documents

_FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
_parts = st.sampled_from(["'s", "'ll", "'", " ", "  ", "\n", "a", "B", "é", "Σ", "12", "!?", "中", "<|endoftext|>", "aaaa", "word"])


@pytest.mark.parametrize("name", _FILES)
def test_ids_equal_the_tokenizers_library(tokenizers_dir, name):
    path = os.path.join(tokenizers_dir, name)
    encoder, library = Encoder(BytePairs(path)), Tokenizer.from_file(path)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.one_of(_parts, st.text(max_size=3)), max_size=12).map("".join))
    def same(text):
        assert np.frombuffer(encoder.encode([text, "x"])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids

    same()


def test_lexicon_holds_its_words_and_no_others(tmp_path):
    words = ["walk", "walks", "talk", "talks", "walking", "é", "a"]
    compile_lexicon(words, [np.array([k, k + 1], "<u4").tobytes() for k in range(len(words))], str(tmp_path / "lexicon"))
    asked = Words(["walks tal é talkings talks a walkin"], spaces=False, classes=character_classes())
    found = dict(zip(asked.texts(np.arange(len(asked.hashes))), Lexicon(str(tmp_path / "lexicon")).find(asked)))
    known = {k.decode(): np.frombuffer(v, "<u4").tolist() for k, v in found.items() if v}
    assert known == {"walks": [1, 2], "é": [5, 6], "talks": [3, 4], "a": [6, 7]}


def test_texts_are_encoded_and_decoded(odd_docs, no_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    want = []
    for row in odd_docs.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        want.append((str(row.doc_id), ids, library.decode(ids, skip_special_tokens=False)))
    got = [(str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in encoded_texts(odd_docs, path).collect()]
    assert sorted(got) == sorted(want)
    assert encoded_texts(no_docs, path).count() == 0


def test_packed_pieces_rebuild_every_document(odd_docs, no_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = packed_documents(docs, path, capacity=64).collect()
    for row in docs.collect():
        ids = np.array([*library.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.piece)
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert sum(p.length for p in own) == len(ids) and all(p.length == 64 for p in own[1:])
        assert all(p.ids_crc32 == crc32(ids[p.start : p.start + p.length].tobytes()) for p in own)
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 64
    assert packed_documents(no_docs, path).count() == 0


@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30), max_size=8))
@settings(max_examples=200, deadline=None)
def test_every_piece_is_packed_once_and_well(sizes):
    packed, used = {}, 0
    for pattern, times in pack_sizes(sizes, 20):
        assert sum(pattern) <= 20 and times > 0
        used += times
        for size in pattern:
            packed[size] = packed.get(size, 0) + times
    assert packed == sizes
    first_fit: list[int] = []
    for size in sorted((s for s, n in sizes.items() for _ in range(n)), reverse=True):
        at = next((k for k, filled in enumerate(first_fit) if filled + size <= 20), len(first_fit))
        first_fit[at:] = [size + (first_fit[at] if at < len(first_fit) else 0), *first_fit[at + 1 :]]
    assert used <= len(first_fit) + 1


def test_pieces_go_to_the_fullest_sequence_that_holds_them():
    """Placing pieces by their counts gives the same sequences as placing one after another."""
    draw = np.random.default_rng(4)
    for _ in range(50):
        sizes = {int(size): int(draw.integers(1, 40)) for size in draw.integers(5, 60, 12)} | {1: 2}
        rooms: list[int] = []
        for size in sorted((s for s, n in sizes.items() for _ in range(n)), reverse=True):
            room = min((r for r in rooms if r >= size), default=100)
            if room in rooms:
                rooms.remove(room)
            rooms.append(room - size)
        counts = np.bincount(list(sizes), list(sizes.values()), 101).astype(np.int64)
        assert sorted(100 - sum(pattern) for pattern, times in _best_fits(counts, 100) for _ in range(times)) == sorted(rooms)
