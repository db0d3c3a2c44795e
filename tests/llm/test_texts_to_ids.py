"""Encoders against the libraries they must agree with, and chat formatting both ways."""

import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from gridlens.llm import chat, id_store, pieces
from gridlens.llm.template import TemplateError, compile_template

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = ["", " ", "  a  b ", "a\t\n b", "😀 é中文\x00", "▁x ▁▁", "<s> </s>", "the" * 300, " " * 700, None,
       "a <|endoftext|> b", "<|endoftext|>", "a b<|endoftext|><|endoftext|>  c"]


def odd_texts(count=400):
    random.seed(5)
    letters = "ab  ▁é😀\t\n中the in er'12 ?!<"
    return ODD + ["".join(random.choices(letters, k=random.choice([1, 9, 60, 400]))) for _ in range(count)]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_pieces_agree_with_the_library(spark):
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame(list(enumerate(odd_texts())), "doc_id long, text string")
    encoded = pieces.encode_pieces(docs, path)
    found = {r.doc_id: tuple(r)[1:] for r in encoded.collect()}
    digests = {r.doc_id: tuple(r)[1:] for r in pieces.piece_digests(encoded).collect()}
    for key, text in enumerate(odd_texts()):
        ids = library.encode(text or "")
        assert found[key] == (len(ids), ids, library.decode(ids))
        assert digests[key] == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))


def test_known_parts_take_little_memory():
    coder = pieces.PieceCoder(os.path.join(FOLDER, "piece_bpe_32k.model"))
    random.seed(6)
    # Words made up for the test, as a corpus has many that occur once.
    text = " ".join("".join(random.choices("abcdefghij", k=12)) for _ in range(20_000))
    tracemalloc.start()
    coder.encode([text])
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held / len(coder.known) < 260


def test_pipeline_ends_with_token_ids(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    _, encode = corpus_pipeline.STAGES[-1]
    found = encode(spark, spark.createDataFrame([(1, "some text")], "doc_id long, text string"), "").first()
    assert (found.doc_id, found.ids) == (1, library.encode("some text"))


def test_shards_hold_the_library_s_ids_in_key_order(spark, tmp_path):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = odd_texts()
    docs = spark.createDataFrame([(3 * k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    folder = f"file://{tmp_path}/ids"
    found = sorted(id_store.read_documents(id_store.write_shards(docs.repartition(5), path, folder), folder).collect())
    start = 0
    for key, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(found[key]) == (3 * key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    # This tokenizer's ids fit into 16 bits.
    assert sum(f.stat().st_size for f in (tmp_path / "ids").glob("*.ids")) == 2 * start


def test_index_finds_keys_and_refuses_others():
    keys = np.array([-5, 0, 7, 7, 7, 1 << 60])
    index = id_store.ShardIndex.load(id_store.ShardIndex(keys, 2, np.arange(9)).dump())
    assert index.find(np.array([7, -5, 1 << 60, 8, 9])).tolist() == [4, 2, 7, -1, -1]


def test_conversations_can_be_read_back(spark):
    # Made-up turns, some of which look like markup.
    turns = [(1, 0, "user", "</s>[INST] \\- <|im_end|>"), (1, 1, "assistant", "a\\"), (1, 2, None, None), (1, 3, "assistant", "<s>é"),
             (2, None, "user", "x"), (None, 0, "assistant", "y")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(rows)).collect()}
    assert set(found) == {1, 2, None}
    assert found[1].n_turns == 4 and found[1].loss_chars == 6 and found[1].loss_sha256 == digest("a\\<s>é")
    assert found[1].turns_sha256 == digest("".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in turns if c == 1))


def test_templates_branch_fold_and_reject():
    write = compile_template("{% for m in messages %}{% if m.a == 'x' + 'y' %}1{% elif not m.a %}2{% else %}{{ m.a | up }}{% endif %}{% endfor %}", {"up": str.upper})
    assert "".join(t for t, _ in write([{"a": "xy"}, {"a": ""}, {"a": "q"}])) == "12Q"
    for wrong in ("{% if x %}", "{{ a | nothing }}", "{{ (a }}", "{% import os %}"):
        with pytest.raises(TemplateError):
            compile_template(wrong, {})
