"""Word n-gram language model with interpolated modified Kneser-Ney smoothing.

A text is its lower-cased words and an end mark. All words that training has not seen count as one more word. Words are
numbered, so an n-gram takes few bytes on its way to the task that counts it. The model is a set of arrays sorted by hash
in the shared folder, which workers memory-map, so no worker has to hold the model in its own memory.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicfeed.llm.language_id import held_out
from civicfeed.llm.shared_files import map_array, new_file
from civicfeed.llm.text import ascii_lower, documents, others, words
from civicfeed.session import scratch_path

ORDER = 2
# White space never occurs within a word, so a line feed can stand after a text. Before it stands a hash of its own.
BEGIN, END = 0, "\n"
# Odd multipliers, one for each place counted from the predicted word.
PLACES = np.random.default_rng(11).integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Hashes are dealt to buckets by their size. A bucket gets the n-grams of about so many bytes of text.
BUCKET_BYTES = 1 << 24
# A task works on about so many words at a time, which bounds its memory.
PIECE_WORDS = 1 << 20
# Counts on their way to a bucket (words, counts), or a finished bucket (file, kind, sums).
TALLIES = pa.schema([("name", pa.string()), ("bucket", pa.int64()), ("size", pa.int64()), ("words", pa.binary()),
                     ("counts", pa.binary()), ("file", pa.string()), ("kind", pa.string()), ("sums", pa.list_(pa.int64()))])
TALLIES_DDL = "name string, bucket long, size long, words binary, counts binary, file string, kind string, sums array<long>"


class Shard(NamedTuple):
    """The file of one bucket: its sorted hashes, then columns of counts of type ``kind``. ``first`` hashes are in earlier ones."""

    bucket: int
    first: int
    size: int
    file: str
    kind: str


class Model(NamedTuple):
    """Where the trained arrays lie, and the totals that scoring needs."""

    order: int
    buckets: int
    shards: dict[str, list[Shard]]
    tokens: int
    vocabulary: int
    # For each length from 1: what to take off counts of 0, 1, 2, and 3 or more.
    discounts: list[list[float]]
    # Of single words: the sum of their counts, and how many have a count of 1, 2, and 3 or more.
    singles: list[int]


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of whole texts with about ``PIECE_WORDS`` words each (column ``tokens``)."""
    for batch in batches:
        offsets = batch.column("tokens").offsets.to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff((offsets[:-1] - offsets[0]) // PIECE_WORDS)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(start, stop - start) for start, stop in zip(cuts, cuts[1:]) if start < stop)


def joined(codes: np.ndarray, sizes: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' words in a row, and where the words to be predicted stand. ``sizes`` are the texts' numbers of words.

    Before each text stand ``order - 1`` marks that are only context.
    """
    ends = np.arange(len(codes)) + np.repeat(np.arange(1, len(sizes) + 1) * (order - 1), sizes)
    out = np.full(len(codes) + len(sizes) * (order - 1), BEGIN, codes.dtype)
    out[ends] = codes
    return out, ends


def gram_hashes(grams) -> np.ndarray:
    """Unsigned 64-bit hashes of n-grams, given as one array for each place; the last is the predicted word."""
    out = np.uint64(0)
    for place, column in enumerate(reversed(grams)):
        out = out + column.astype(np.uint64) * PLACES[place]
    return out


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each hash; larger hashes never come into an earlier bucket."""
    return (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)


def summed(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of the distinct n-grams, the n-grams, and the sums of their counts (a column for each n-gram)."""
    hashes = gram_hashes(grams)
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    return hashes[first], grams[:, order[first]], np.add.reduceat(counts[:, order], first, axis=1)


def _tallies(name: str, grams: np.ndarray, counts: np.ndarray, buckets: int) -> list[dict]:
    """Counts of n-grams as one row for each bucket."""
    hashes, grams, counts = summed(grams, counts)
    edges = np.searchsorted(bucket_of(hashes, buckets), np.arange(buckets + 1, dtype=np.uint64)).tolist()
    return [{"name": name, "bucket": b, "size": stop - start, "words": _pack(grams[:, start:stop]),
             "counts": _pack(counts[:, start:stop])} for b, (start, stop) in enumerate(zip(edges, edges[1:])) if start < stop]


def _pack(columns: np.ndarray) -> bytes:
    return pa.compress(columns.tobytes(), codec="zstd", asbytes=True)


def _unpack(table: pa.Table, column: str, kind: str, rows: int) -> np.ndarray:
    """Columns of ``rows`` values of type ``kind`` from all tallies of a bucket."""
    sizes = table.column("size").to_pylist()
    width = np.dtype(kind).itemsize * rows
    return np.concatenate([np.frombuffer(pa.decompress(packed.as_py(), size * width, "zstd"), kind).reshape(rows, size)
                           for packed, size in zip(table.column(column), sizes)], axis=1)


def _count_words(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            found, counts = np.unique(batch.column(0).flatten().to_numpy().view(np.uint64), return_counts=True)
            yield from pa.Table.from_pylist(_tallies("words", found[None], counts[None], buckets), TALLIES).to_batches()


def _count_grams(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        tokens = batch.column("tokens")
        numbers, _ = word_numbers(model, tokens.flatten().to_numpy())
        codes, ends = joined(numbers.astype(_number_kind(model.vocabulary)), np.diff(tokens.offsets.to_numpy()), model.order)
        grams, _, counts = distinct_grams(codes, ends, model.order)
        rows = _tallies(f"grams{model.order}", grams, counts[None], model.buckets)
        yield from pa.Table.from_pylist(rows, TALLIES).to_batches()


def _number_kind(vocabulary: int) -> str:
    """Type that holds the numbers of all words and of the two marks before them."""
    return "<u4" if vocabulary + 2 < 1 << 32 else "<u8"


def distinct_grams(codes: np.ndarray, ends: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams ending in a predicted word, one in each column; which one each word ends; the counts."""
    hashes = gram_hashes([codes[ends - place] for place in range(order - 1, -1, -1)])
    _, first, which, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    return codes[ends[first] - np.arange(order - 1, -1, -1)[:, None]], which, counts


def _finish(key: tuple, table: pa.Table, folder: str, buckets: int, kind: str) -> pa.Table:
    """Add up a bucket's counts and store them; n-grams also yield the counts of their contexts and of the next shorter ones.

    A shorter n-gram counts the distinct words seen before it.
    """
    if table.column("file")[0].is_valid:
        return table
    name, bucket = (k.as_py() for k in key)
    length = int(name.removeprefix("grams")) if name.startswith("grams") else 0
    places = length or (int(name.removeprefix("contexts")) - 1 if name.startswith("contexts") else 1)
    hashes, grams, counts = summed(_unpack(table, "words", kind, places),
                                   _unpack(table, "counts", "<i8", 4 if name.startswith("contexts") else 1))
    small = np.min_scalar_type(counts.max()).newbyteorder("<")
    uri, out = new_file(folder, f".{name}")
    with out:
        out.write(hashes.astype("<u8").tobytes())
        out.write(counts.astype(small).tobytes())
    n = counts[0]
    rows = [{"name": name, "bucket": bucket, "size": len(hashes), "file": uri, "kind": small.str,
             "sums": [int(n.sum()), *(int(np.count_nonzero(n == k)) for k in (1, 2, 3, 4))]}]
    if length > 1:
        rows += _tallies(f"contexts{length}", grams[:-1], np.stack([n, n == 1, n == 2, n > 2]).astype(np.int64), buckets)
        rows += _tallies(f"grams{length - 1}", grams[1:], np.ones((1, len(n)), np.int64), buckets)
    return pa.Table.from_pylist(rows, TALLIES)


def store(tallies: DataFrame, folder: str, buckets: int, kind: str, rounds: int) -> tuple[dict[str, list[Shard]], dict[str, list[int]]]:
    """Add up tallies of words of type ``kind``, in as many rounds as the n-grams have words, and write the arrays to ``folder``.

    Returns the arrays' files by name, and for each name the sum of its counts and how many are 1, 2, 3 and 4.
    """
    def finish(key, table):
        return _finish(key, table, folder, buckets, kind)

    for _ in range(rounds):
        tallies = tallies.groupBy("name", "bucket").applyInArrow(finish, TALLIES_DDL)
    shards: dict[str, list[Shard]] = {}
    sums: dict[str, list[int]] = {}
    for r in sorted(tallies.drop("words", "counts").collect(), key=lambda r: (r["name"], r["bucket"])):
        found = shards.setdefault(r["name"], [])
        first = found[-1].first + found[-1].size if found else 0
        found.append(Shard(r["bucket"], first, r["size"], r["file"], r["kind"]))
        sums[r["name"]] = [a + b for a, b in zip(sums.get(r["name"], [0] * 5), r["sums"])]
    return shards, sums


def look_up(model: Model, name: str, hashes: np.ndarray, columns: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Place of each hash among all those stored as ``name`` (-1 if it is not), and its columns of counts (0 if not)."""
    distinct, at = np.unique(hashes, return_inverse=True)
    places, counts = np.full(len(distinct), -1), np.zeros((columns, len(distinct)), np.int64)
    edges = np.searchsorted(bucket_of(distinct, model.buckets), np.arange(model.buckets + 1, dtype=np.uint64))
    for shard in model.shards.get(name, []):
        part = slice(edges[shard.bucket], edges[shard.bucket + 1])
        if part.start == part.stop:
            continue
        data = _array(shard.file)
        stored = data[:8 * shard.size].view("<u8")
        found = np.minimum(np.searchsorted(stored, distinct[part]), shard.size - 1)
        hit = stored[found] == distinct[part]
        places[part] = np.where(hit, found + shard.first, -1)
        counts[:, part] = np.where(hit, data[8 * shard.size:].view(shard.kind).reshape(columns, shard.size)[:, found], 0)
    return places[at], counts[:, at]


@functools.lru_cache(maxsize=512)
def _array(uri: str) -> np.ndarray:
    return map_array(uri, "u1")


def word_numbers(model: Model, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of words given by hash, and how often training has seen them. ``BEGIN`` keeps its number, 1 is any unseen word."""
    places, (counts,) = look_up(model, "words", gram_hashes([hashes]))
    return np.where(hashes == BEGIN, BEGIN, places + 2), counts


def discounts(counts_of_counts: list[int]) -> list[float]:
    """What to take off counts of 1, 2, and 3 or more, from how many n-grams have counts 1, 2, 3 and 4."""
    n1, n2, n3, n4 = counts_of_counts
    if not (n1 and n2 and n3 and n4):
        return [0.5, 0.75, 0.9]  # too few n-grams to estimate from
    y = n1 / (n1 + 2 * n2)
    return [min(max(k - (k + 1) * y * more / less, 0.05), k - 0.05)
            for k, less, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]


def token_hashes(text) -> F.Column:
    """Hashes of a text's tokens: its words and one end mark."""
    return F.transform(F.concat(words(ascii_lower(text)), F.array(F.lit(END))), lambda w: F.xxhash64(w))


def train(docs: DataFrame, folder: str, order: int = ORDER) -> Model:
    """Count all ``docs`` (text) and store the model's arrays below ``folder``. A null text counts as empty."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    tokens = docs.select(token_hashes(F.col("text")).alias("tokens"))
    shards, sums = store(tokens.mapInArrow(partial(_count_words, buckets=buckets), TALLIES_DDL), folder, buckets, "<u8", 1)
    vocabulary = sum(s.size for s in shards.get("words", []))
    model = Model(order, buckets, shards, sums.get("words", [0])[0], vocabulary, [], [])
    grams, sums = store(tokens.mapInArrow(partial(_count_grams, model=model), TALLIES_DDL), folder, buckets,
                        _number_kind(vocabulary), order)
    seen = [sums.get(f"grams{n}", [0] * 5) for n in range(1, order + 1)]
    total, ones, twos, *_ = seen[0]
    return model._replace(shards=shards | grams, discounts=[[0.0, *discounts(s[1:])] for s in seen],
                          singles=[total, ones, twos, sum(s.size for s in grams.get("grams1", [])) - ones - twos])


def gram_probabilities(model: Model, grams: np.ndarray) -> np.ndarray:
    """Probability of the last word of each row of word hashes after the words before it."""
    return _probabilities(model, word_numbers(model, grams.ravel())[0].reshape(grams.shape).T)


def _probabilities(model: Model, grams: np.ndarray) -> np.ndarray:
    """``gram_probabilities`` for columns of word numbers."""
    p = np.full(grams.shape[1], 1 / (max(model.vocabulary, 1) + 1))
    for n, off in enumerate(np.array(model.discounts), 1):
        _, (count,) = look_up(model, f"grams{n}", gram_hashes(grams[-n:]))
        total, *kinds = look_up(model, f"contexts{n}", gram_hashes(grams[-n:-1]), 4)[1] if n > 1 else np.array(model.singles)
        taken = sum(less * kind for less, kind in zip(off[1:], kinds))
        p = np.where(total > 0, (count - off[np.minimum(count, 3)] + taken * p) / np.maximum(total, 1), p)
    return p


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    least = model.tokens + 0.1 * (model.vocabulary + 1)
    for batch in pieces(batches):
        tokens, n_rows = batch.column("tokens"), batch.num_rows
        sizes = np.diff(tokens.offsets.to_numpy())
        rows = np.repeat(np.arange(n_rows), sizes)
        numbers, counts = word_numbers(model, tokens.flatten().to_numpy())
        base = np.bincount(rows, np.log10((counts + 0.1) / least), n_rows)
        known = np.bincount(rows, counts > 0, n_rows).astype(np.int64)
        grams, which, _ = distinct_grams(*joined(numbers, sizes, model.order), model.order)
        score = np.bincount(rows, np.log10(_probabilities(model, grams))[which], n_rows)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(i) for i in range(batch.num_columns - 1)), pa.array(sizes, pa.int64()), pa.array(known),
             pa.array([model.tokens] * n_rows, pa.int64()), pa.array(base), pa.array(score)],
            [*batch.schema.names[:-1], "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Replace column ``text`` by its log10 probabilities: ``score`` from the model, ``base_score`` from single words.

    Also adds the tokens of the text (words and one end mark), how many of them training has seen, and the
    tokens seen in training. A null text counts as empty. Perplexity per token is ``10 ** (-score / n_tokens)``.
    Other columns stay, but those called like a new one are replaced.
    """
    rest = others(docs, "text", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*rest).schema),
                        "n_tokens long, n_known long, train_tokens long, base_score double, score double"])
    return docs.select(*rest, token_hashes(F.col("text")).alias("tokens")).mapInArrow(partial(_score, model=model), schema)


def lm_query(spark: SparkSession, base: str) -> DataFrame:
    """Score every document with a model learned from nine tenths of them."""
    docs = documents(spark, base, "doc_id", "text").withColumn("held_out", held_out(F.col("doc_id"), 10, 0))
    model = train(docs.filter("not held_out"), scratch_path(spark, "ngram-lm"))
    return score(docs.select("doc_id", "held_out", "text"), model)
