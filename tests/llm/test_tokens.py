"""Token records and packing: exact round trips over rows built here (texts are made up for the tests)."""

import functools
import random
import zlib
from io import BytesIO

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from civicfeed.llm.packing import _pack, hilbert_key, pack
from civicfeed.llm.token_records import frame, read_frames, read_records, with_starts, write_records
from civicfeed.llm.tokens import Encoder, tokenizer_path

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    odd = [None, "", " ", "\n\n a\t\t b ", "don't  STOP<|endoftext|> now", "naïve İΣ Σ 中文　x​y\x1c z", "w" * 9000]
    long = [" ".join("".join(rng.choices("etaoin", k=rng.randint(1, 8))) for _ in range(n)) for n in (5, 3000, 40, 700)]
    return [(i * 7 % 101, t, "clash") for i, t in enumerate(odd + long + odd)] + [(None, "no id", "clash")]


whole_texts = functools.cache(lambda name: Tokenizer.from_file(tokenizer_path(name)))


def ids_of(name, text):
    return whole_texts(name).encode(text or "", add_special_tokens=False).ids + [1]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_word_by_word_encoding_equals_whole_texts(name):
    rng = random.Random(9)
    texts = ["".join(rng.choices("ab'sS 1\n\t ́é!.\x1c\x85​İΣ<>中　\r", k=rng.randint(0, 15))) for _ in range(400)]
    encoder = Encoder(tokenizer_path(name))
    for _ in range(2):  # the second time from the store
        assert [np.frombuffer(b, encoder.dtype).tolist() for b in encoder.encode(texts, 1)] == [ids_of(name, t) for t in texts]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_words_with_marks_encode_their_word_once(name):
    sent, encoder = [], Encoder(tokenizer_path(name))
    tokenizer = encoder.tokenizer

    class Counting:
        def encode_batch(self, texts, **options):
            sent.extend("".join(t) for t in texts)
            return tokenizer.encode_batch(texts, **options)

    encoder.tokenizer = Counting()
    texts = ["On zebra. zebra, zebra; zebra", "so zebra! zebra<|endoftext|> zebra.\nZebra, it's. i\u0307. \u0130."]
    assert [np.frombuffer(b, encoder.dtype).tolist() for b in encoder.encode(texts, 1)] == [ids_of(name, t) for t in texts]
    # Once as a word, once before the special token.
    assert "".join(sent).count("zebra") == 2


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_words_joined_by_marks_encode_once(name):
    sent, encoder = [], Encoder(tokenizer_path(name))
    tokenizer = encoder.tokenizer

    class Counting:
        def encode_batch(self, texts, **options):
            sent.extend("".join(t) for t in texts)
            return tokenizer.encode_batch(texts, **options)

    encoder.tokenizer = Counting()
    texts = ["On zebra zebra.horse zebra,cat zebra-dog. zebra/cow", "A zebra(zebra"]
    assert [np.frombuffer(b, encoder.dtype).tolist() for b in encoder.encode(texts, 1)] == [ids_of(name, t) for t in texts]
    # After a space, and after a bracket.
    assert "".join(sent).count("zebra") == 2


def test_encoder_forgets_words_out_of_use(monkeypatch):
    monkeypatch.setattr("civicfeed.llm.tokens.CACHED_PIECES", 3)
    encoder = Encoder(tokenizer_path(BYTES))
    for text in ("one two three four", "two five", "two six", "five"):
        assert np.frombuffer(encoder.encode([text], 1)[0], encoder.dtype).tolist() == ids_of(BYTES, text)
    assert " one" not in encoder.known and " four" not in encoder.known


def test_records_round_trip(spark, rows, tmp_path):
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string")
    got = with_starts(read_records(write_records(docs, str(tmp_path / "records"), tokenizer_path(WORDS)))).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((i for i, *_ in rows), key=lambda i: (i is not None, i))
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in got) == sorted(
        (str(i), ids_of(WORDS, t)) for i, t, _ in rows)
    at = 0
    for r in got:
        assert (r.start, r.ids_crc32, len(r.ids)) == (at, zlib.crc32(r.ids), 4 * r.n_tokens)
        at += r.n_tokens


def test_damaged_records_are_noticed():
    data = frame(b"first") + frame(b"")
    assert list(read_frames(BytesIO(data))) == [b"first", b""]
    for bad in (data[:-1], data[:5], data.replace(b"first", b"fIrst"), b"\1" + data[1:]):
        with pytest.raises(ValueError):
            list(read_frames(BytesIO(bad)))


def test_packing_loses_nothing(spark, rows):
    docs = spark.createDataFrame([r for r in rows if r[0] is not None], "doc_id long, text string, curve string")
    pieces = pack(docs, tokenizer_path(BYTES), length=256).toPandas()
    sequences = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    partial = 0
    for _, s in sequences:
        assert s.offset.tolist() == [0, *s.length.cumsum()[:-1]] and s.length.sum() <= 256
        partial += s.length.sum() < 256
    assert partial <= 8
    by_doc = {k: b"".join(g.ids) for k, g in pieces.sort_values("start").groupby("doc_id") if g.start.is_unique}
    assert len(by_doc) > 5 and all(np.frombuffer(b, "<u4").tolist() == ids_of(BYTES, dict((i, t) for i, t, _ in rows)[k])
                                   for k, b in by_doc.items())
    assert pieces.length.sum() == sum(len(ids_of(BYTES, t)) for i, t, _ in rows if i is not None)


def test_packing_hands_on_pieces_in_bounded_batches():
    ids = np.arange(300_000, dtype="<u4") % 50_000
    data = zstandard.compress(ids.tobytes())
    docs = pa.RecordBatch.from_pydict({"doc_id": [*range(40)], "doc_tokens": [len(ids)] * 40, "width": pa.array([4] * 40, pa.int32()),
                                       "task": [0] * 40, "ids": [data] * 40})
    sizes, pieces = [], 0
    for batch in _pack(iter([docs]), 2048, True):
        sizes.append(batch.nbytes)
        pieces += sum(batch.column("length").to_pylist())
    assert pieces == 40 * len(ids) and max(sizes) < 8_000_000


def test_hilbert_curve_visits_neighbours():
    side = np.arange(8)
    cells = np.stack([a.ravel() for a in np.meshgrid(side, side, side)], 1)
    order = np.argsort(keys := hilbert_key(cells, 3))
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def test_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(docs, tokenizer_path(BYTES)).isEmpty()
    assert with_starts(read_records(write_records(docs, str(tmp_path / "none"), tokenizer_path(WORDS)))).isEmpty()
