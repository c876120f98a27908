"""Tokenization against the libraries, and token-id files against what was written."""

import string
import time
import zlib

import numpy as np
import pytest
from fleetrisk.llm.idcoder import HEADER, decode_block, encode_block
from fleetrisk.llm.pieces import decode_pieces, encode_pieces, piece_model
from fleetrisk.llm.pretokens import spaced_units
from fleetrisk.llm.store import work_folder
from fleetrisk.llm.token_counts import count_tokens
from fleetrisk.llm.token_files import UnitEncoder, read_token_files, write_token_files
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

TEXTS = [
    "The quick brown fox, isn't it?", "", None, " ", "  two  spaces\n\nand lines \n", "a" * 700, "ababab" * 50 + " tail", "日本語 テキスト 😀", "a <|endoftext|> b  <|endoftext|>c",
    "<s> </s> <0x41> ▁▁ a▁b", "\x00\x01\ttab", "no break 　 wide", "the the the " * 900, "ΑΣ İstanbul é", "=" * 333, "\n",
]


@pytest.fixture
def rows():
    return [*enumerate(TEXTS), (3, "repeated id"), (None, "no id")]


def test_pieces_equal_the_library(documents, tokenizer, rows):
    path = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    encoded = encode_pieces(documents(rows), path)
    assert encoded.columns == documents(rows).columns
    found = decode_pieces(encoded, path).collect()
    assert len(found) == len(rows)
    for r in found:
        ids = library.encode(r.text or "")
        assert (r.ids, r.decoded) == (ids, library.decode(ids) if ids else "")
    assert encode_pieces(documents(rows).limit(0), path).count() == 0


@pytest.mark.parametrize("letters", [string.ascii_letters + string.digits + "+/", "etaoinshr", "ab", "=", "é水x"])
def test_long_unbroken_text_is_encoded_fast(tokenizer, letters):
    path = tokenizer("piece_bpe_32k.model")
    library, model = SentencePieceProcessor(model_file=path), piece_model(path)
    texts = ["".join(np.random.default_rng(1).choice(list(letters), size)) for size in (127, 128, 129, 3000, 100_000)]
    start = time.process_time()
    found = [np.frombuffer(ids, "<i4").tolist() for ids in model.encode(texts)]
    assert time.process_time() - start < 3
    assert found == [library.encode(t) for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(documents, tokenizer, rows, name):
    path = tokenizer(name)
    if name.endswith(".model"):
        library = SentencePieceProcessor(model_file=path)
        count = lambda text: len(library.encode(text))
    else:
        library = Tokenizer.from_file(path)
        count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    found = count_tokens(documents(rows), path, limit=100, table_size=3).collect()
    want = sorted(((i is None, i or 0), len((t or "").encode()), n := count(t or ""), n > 100) for i, t in rows)
    assert sorted(((r.doc_id is None, r.doc_id or 0), r.n_bytes, r.n_tokens, r.over_limit) for r in found) == want
    assert count_tokens(documents(rows).limit(0), path).count() == 0


@pytest.mark.parametrize("ids", [[], [0], [5] * 70_000, range(50_257), np.random.default_rng(1).integers(0, 50_257, 60_000), np.random.default_rng(2).zipf(1.3, 90_000) % 50_257])
def test_blocks_come_back_whole(ids):
    ids = np.array(ids, np.uint32)
    block = encode_block(ids)
    assert (decode_block(block[:HEADER.size], block[HEADER.size:]) == ids).all()


def test_a_damaged_block_is_noticed():
    block = bytearray(encode_block(np.arange(5000, dtype=np.uint32)))
    block[len(block) // 2] ^= 1
    with pytest.raises(ValueError):
        decode_block(bytes(block[:HEADER.size]), bytes(block[HEADER.size:]))


def test_token_files_hold_all_documents_in_order(spark, documents, tokenizer, rows):
    path, folder = tokenizer("byte_bpe_50k.json"), work_folder(spark, "test")
    library = Tokenizer.from_file(path)
    manifest = write_token_files(documents(rows), path, folder)
    found = sorted(read_token_files(manifest, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    want = sorted((i is None, i or 0, zlib.crc32(np.array(library.encode(t or "", add_special_tokens=False).ids + [0], "<u4").tobytes())) for i, t in rows)
    assert sorted((r.doc_id is None, r.doc_id or 0, zlib.crc32(r.ids)) for r in found) == want
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    empty = work_folder(spark, "test")
    assert read_token_files(write_token_files(documents(rows).limit(0), path, empty), empty).count() == 0


def test_words_encoded_together_equal_words_encoded_alone(tokenizer):
    path = tokenizer("byte_bpe_50k.json")
    encode, alone = UnitEncoder(Tokenizer.from_file(path)), Tokenizer.from_file(path)
    units = ["first", " second", " é\u00a0", " a\nb", " \u2003", "\n", " 's", " <|endoftext|>", "<|endoftext|>", " 12,5", "\x85", " x\x1c", ""]
    assert [np.frombuffer(ids, np.uint32).tolist() for ids in encode([u.encode() for u in units])] == [alone.encode(u, add_special_tokens=False).ids for u in units]


def test_units_keep_odd_spaces_with_their_neighbours():
    assert spaced_units(b"a b, c") == [b"a", b" b,", b" c"]
    assert spaced_units(b"a  b \n c ") == [b"a ", b" b \n", b" c "]
    assert spaced_units(b"") == [b""]
