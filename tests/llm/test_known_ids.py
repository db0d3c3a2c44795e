"""Stored ids of words: the same as the library's, whatever stands beside a word, and small."""

import os
import random
import tracemalloc

import numpy as np
from tokenizers import Tokenizer

from gridlens.llm import id_store, known_ids, pieces

FOLDER = os.environ["TOKENIZER_DIR"]


def flat(texts):
    """The bytes of all texts and their bounds."""
    encoded = [t.encode() for t in texts]
    return np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)])


def test_words_are_cut_only_where_the_library_cuts():
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    coder, library = id_store.TextCoder(path), Tokenizer.from_file(path)
    random.seed(7)
    # Made up for the test: marks, line ends, wide spaces, contractions and accents side by side.
    texts = ["", "a ", "b  ", ".", "", "\nc", "it's.'re", *("".join(random.choices("  abcS.,!\n\n'1é×÷ß 　 \t中", k=random.choice([1, 2, 5, 40]))) for _ in range(4000))]
    found = coder.encode(*flat(texts))
    assert [x.tolist() for x in found] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert coder.encode(*flat(["", ""]))[1].tolist() == []


def test_the_library_gets_each_word_once():
    coder = id_store.TextCoder(os.path.join(FOLDER, "byte_bpe_50k.json"))
    given, encode = [], coder.known.encode
    coder.known.encode = lambda words: given.extend(words) or encode(words)
    coder.encode(*flat(["the plain word, a word. a word", "one word!\nplain word"]))
    coder.encode(*flat(["the word, one"]))
    assert sorted(given) == sorted({*given}) and given.count(" word") == 1 and not {" word,", " word."} & {*given}


def test_words_that_share_a_slot_keep_their_own_ids():
    def encode(words):
        return np.array([ord(c) for w in words for c in w]), np.array([*map(len, words)])

    store = known_ids.KnownIds(encode, np.dtype(np.int64), slots=4)
    random.seed(8)
    for _ in range(20):
        words = ["".join(random.choices("abc", k=random.randint(1, 20))) for _ in range(50)]
        data, bounds = flat(words)
        ids, ends = store.find(data, bounds[:-1], bounds[1:])
        assert ids.tolist() == data.tolist() and ends.tolist() == bounds.tolist()
    assert len(store) == 4


def test_known_parts_are_held_as_ids_only():
    coder = pieces.PieceCoder(os.path.join(FOLDER, "piece_bpe_32k.model"))
    random.seed(9)
    # Words made up for the test.
    text = " ".join("".join(random.choices("abcdefghij", k=12)) for _ in range(20_000))
    tracemalloc.start()
    coder.encode([text])
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held / len(coder.known) < 100
