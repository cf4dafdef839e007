"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np

WHITE_SPACE = "\t-\r \x85\xa0  -     　"
# White space with the word after it. Byte-level and word-level BPE both start a new unit wherever
# white space follows a word, so pieces encode on their own exactly as they do within the text.
PIECE = f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+"
# Letters that stay one letter each when a text is normalised; the capital dotted i does not. A row of them is one unit, with
# the space before it.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f"
PLAIN = re.compile(f" [{LETTERS}]+")
# A new unit also starts at marks after a letter. Apostrophes are left out, as "'s" may be a unit.
MARKS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
CACHED_PIECES = 500_000
CACHED_LENGTH = 64
# Pieces encoded as one text.
TOGETHER = 200


def tokenizer_path(name: str) -> str:
    """Path of tokenizer file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts with a tokenizer file to little-endian unsigned 16-bit or 32-bit ids.

    Encoded pieces are kept between texts, up to about ``CACHED_PIECES``; then only those in current use stay, so
    memory stays bounded. Results do not depend on what is kept.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker per core
        from tokenizers import Tokenizer
        from tokenizers.normalizers import Sequence
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = self.steps = Tokenizer.from_file(path)
        self.whole = self.steps.normalizer or Sequence([]), self.steps.pre_tokenizer
        self.ready = Sequence([]), WhitespaceSplit()
        # How a word reaches the model: what stands for each letter, and for the space before it.
        self.letters = {ord(c): self._shown(c) for c in map(chr, range(0x250)) if PLAIN.fullmatch(" " + c)}
        self.space = " " + self._shown(" a").removesuffix(self._shown("a"))
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        # Tokens such as "<|endoftext|>" must not be cut.
        whole = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        marks = re.escape("".join(c for c in MARKS if c not in whole))
        self.pieces = re.compile(
            f" ?[{LETTERS}]++(?=[{WHITE_SPACE}{marks}]|\\Z)"  # a word
            f"|[{marks}]++(?=[{WHITE_SPACE}{LETTERS}]|\\Z)"  # marks after it
            f"|(?! )[{WHITE_SPACE}](?=[{LETTERS}])"  # a line feed or the like before a word
            f"|{PIECE}").findall

    def _shown(self, text: str) -> str:
        """``text`` as the tokenizer's first steps hand it to the model."""
        normalizer, splitter = self.whole
        return "".join(part for part, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text)))

    def encode(self, texts: Iterable[str | None], end: int) -> list[bytes]:
        """Ids of each text followed by id ``end``, as bytes; a null text counts as empty."""
        pieces = [self.pieces(t or "") for t in texts]
        used = set().union(*pieces)
        if len(self.known) > CACHED_PIECES:
            self.known = {p: self.known[p] for p in used if p in self.known}
        new = used.difference(self.known)
        self.known.update(self._encode_pieces(new))
        last = np.array([end], self.dtype).tobytes()
        out = [b"".join(map(self.known.__getitem__, p)) + last for p in pieces]
        for piece in new:
            if len(piece) > CACHED_LENGTH:
                del self.known[piece]
        return out

    def _encode_pieces(self, new: set[str]) -> Iterator[tuple[str, bytes]]:
        """Each piece with its ids."""
        plain = [p for p in new if PLAIN.fullmatch(p)]
        # Most new pieces are words of letters only. They skip the tokenizer's first steps, which take as long as the model.
        self.steps.normalizer, self.steps.pre_tokenizer = self.ready
        try:
            yield from self._encode_groups(plain, lambda g: "".join(g).translate(self.letters).replace(" ", self.space))
        finally:
            self.steps.normalizer, self.steps.pre_tokenizer = self.whole
        yield from self._encode_groups(list(new.difference(plain)))

    def _encode_groups(self, pieces: list[str], running: Callable[[list[str]], str] | None = None) -> Iterator[tuple[str, bytes]]:
        """Pieces with their ids. A group of pieces is encoded as one text, which costs less than texts of their own; ``running``
        makes it running text, which costs less again."""
        size = self.dtype.itemsize
        for i in range(0, len(pieces), 50 * TOGETHER):
            groups = [pieces[k:k + TOGETHER] for k in range(i, min(i + 50 * TOGETHER, len(pieces)), TOGETHER)]
            texts = [running(g) for g in groups] if running else groups
            for group, e in zip(groups, self.tokenizer.encode_batch(texts, is_pretokenized=not running, add_special_tokens=False)):
                counts = np.bincount(np.array(e.word_ids, np.int64), minlength=len(group))
                data = np.array(e.ids, self.dtype).tobytes()
                ends = [0, *(size * np.cumsum(counts)).tolist()]
                yield from zip(group, map(data.__getitem__, map(slice, ends, ends[1:])))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and tokenizer file."""
    return Encoder(path)
