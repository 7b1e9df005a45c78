"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a piece has exactly one token that can end its encoding: the
token whose left neighbour, the last token of the shorter prefix, does not
merge with it. Storing that token for each prefix gives the encoding of the
whole piece, of any prefix of it and of any text appended to it without
starting again; after an edit only the prefixes behind it are recomputed.
"""

from __future__ import annotations

import base64
import hashlib
import re

import numpy as np
import regex
from pyspark.sql import DataFrame

from fleetbook.llm.texts import add_text_columns

# Unicode's White_Space property, which the split pattern means by \s.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Contractions, words, numbers and other marks with the space before them, white space.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# The same matches, found faster, for texts in which every number is a decimal digit.
_SPLIT_LATIN = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+"
    rf"| ?(?:[^\w{_SPACE}]|_)+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_NOT_LATIN = re.compile(r"[^\x00-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ]")
# Entries after which a cache starts anew; it only saves time.
_CACHE = 200_000
# Longest piece, in bytes, that the caches hold.
_SHORT = 64


class Vocabulary:
    """Token ranks and the test whether two tokens may stand side by side."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in
                      (line.split() for line in rank_file.splitlines() if line.strip())}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, self.ranks))
        # Whether two tokens stay apart, by left << 32 | right; ``start`` is the left of a first token.
        self.start = len(self.tokens)
        self.pairs: dict[int, bool] = {}
        # The two tokens that merging joins last into each token, and the token that a pair is joined into.
        self.halves = [(rank, rank) for rank in range(self.start)]
        self.joined: dict[int, int] = {}
        self.in_order = True
        made = {rank for rank, token in enumerate(self.tokens) if token and self._split(token, rank)}
        if not self.in_order:
            made = {rank for token, rank in self.ranks.items() if self.merged(token) == [rank]}
        # The tokens that each beginning of a token ends in, with their lengths, longest first.
        self.endings: dict[bytes, tuple] = {b"": ()}
        for part in sorted({t[:k] for t in self.ranks for k in range(1, len(t) + 1)}, key=len):
            shorter = self.endings[self.known_end(part[1:])]
            rank = self.ranks.get(part)
            self.endings[part] = ((rank, len(part)), *shorter) if rank in made else shorter

    def _split(self, token: bytes, rank: int) -> bool:
        """Find the halves of a token, those of lower ranks being known; whether merging makes the token at all."""
        for i in range(1, len(token)):
            left, right = self.ranks.get(token[:i], rank), self.ranks.get(token[i:], rank)
            if left < rank and right < rank and self._apart(left, right):
                self.halves[rank] = left, right
                self.joined[left << 32 | right] = rank
                return True
        if len(token) > 1 and self.merged(token) == [rank]:
            self.in_order = False  # a half ranks behind the whole
        return len(token) == 1

    def merged(self, piece: bytes) -> list[int]:
        """The tokens of a short piece by merging: always the lowest rank, leftmost first."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            pairs = [self.ranks.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            i = pairs.index(min(pairs))
            if pairs[i] == np.inf:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def _apart(self, left: int, right: int) -> bool:
        """Whether merging never joins parts of two tokens, found by undoing their merges from the last to the first."""
        halves, joined = self.halves, self.joined.get
        limit = self.start
        while True:
            if joined(left << 32 | right, limit) < limit:
                return False  # this merge comes before the one undone last
            inner_left, inner_right = halves[left][1], halves[right][0]
            if inner_left != left and (left > right or inner_right == right):
                limit, left = left, inner_left
            elif inner_right != right:
                limit, right = right + 1, inner_right
            else:
                return True

    def fits(self, left: int, right: int) -> bool:
        """Whether merging leaves both tokens as they are."""
        if left == self.start:
            found = True  # every token of ``endings`` is made by merging
        elif self.in_order:
            found = self._apart(left, right)
        else:
            found = self.merged(self.tokens[left] + self.tokens[right]) == [left, right]
        if len(self.pairs) >= _CACHE:
            self.pairs.clear()
        self.pairs[left << 32 | right] = found
        return found

    def known_end(self, part: bytes) -> bytes:
        """The longest end of some bytes with which a token begins."""
        while part not in self.endings:
            part = part[1:]
        return part


class PrefixEncoding:
    """The encoding of a growing piece: ``last[i]`` ends the encoding of its first i bytes."""

    def __init__(self, vocabulary: Vocabulary, piece: bytes = b""):
        self.vocabulary, self.piece = vocabulary, b""
        self.last = [vocabulary.start]
        self.append(piece)

    def append(self, more: bytes) -> None:
        """Extend the piece; earlier prefixes keep their tokens."""
        start = len(self.piece)
        self.piece += more
        endings, known, fits = self.vocabulary.endings, self.vocabulary.pairs.get, self.vocabulary.fits
        piece, last = self.piece, self.last
        part = self.vocabulary.known_end(piece[max(0, start - self.vocabulary.longest):start])
        for end in range(start + 1, len(piece) + 1):
            part += piece[end - 1:end]
            while part not in endings:
                part = part[1:]
            for token, length in endings[part]:
                left = last[end - length]
                apart = known(left << 32 | token)
                if fits(left, token) if apart is None else apart:
                    last.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks a byte")

    def replace(self, begin: int, end: int, new: bytes) -> None:
        """Replace bytes [begin, end); only prefixes longer than ``begin`` are encoded anew."""
        rest = new + self.piece[end:]
        self.piece = self.piece[:begin]
        del self.last[begin + 1:]
        self.append(rest)

    def ids(self) -> list[int]:
        """The tokens of the whole piece, found from the last to the first."""
        ids, end, tokens = [], len(self.piece), self.vocabulary.tokens
        while end:
            ids.append(self.last[end])
            end -= len(tokens[ids[-1]])
        return ids[::-1]


class _Pieces(dict):
    """Piece of text -> its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode("utf-8", "surrogatepass")
        whole = self.vocabulary.ranks.get(raw)
        if whole is not None:
            ids = [whole]
        else:
            ids = PrefixEncoding(self.vocabulary, raw).ids()
        out = np.array(ids, "<u4").tobytes()
        if len(raw) <= _SHORT:
            if len(self) >= _CACHE:
                self.clear()
            self[piece] = out
        return out


class Codec:
    """Encodes whole texts, each match of the split pattern separately, and decodes ids."""

    def __init__(self, rank_file: bytes):
        self.vocabulary = Vocabulary(rank_file)
        self._pieces = _Pieces(self.vocabulary)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        split = SPLIT if _NOT_LATIN.search(text) else _SPLIT_LATIN
        return b"".join(map(self._pieces.__getitem__, split.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.vocabulary.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_codecs: dict[bytes, Codec] = {}


def _codec(rank_file: bytes) -> Codec:
    """One codec per Python process and rank file, so that its caches outlive a task."""
    key = hashlib.sha256(rank_file).digest()
    if key not in _codecs:
        _codecs[key] = Codec(rank_file)
    return _codecs[key]


def encode_texts(docs: DataFrame, rank_path: str, text: str = "text",
                 keep_ids: bool = True) -> DataFrame:
    """Encode ``text`` of every row and decode it again.

    ``rank_path`` is a rank file as tiktoken reads it, on the machine that
    plans the job. Adds ``n_tokens`` (long), ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers), ``decoded_sha256`` (of the
    decoded bytes), both lower-case hex, and ``ids`` (those integers, binary)
    if ``keep_ids``. NULL and empty text give no tokens. Input columns with
    these names are replaced; all others are kept, the text included.
    """
    with open(rank_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())  # one vocabulary file
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * keep_ids

    def make():
        codec, sha = _codec(ranks.value), hashlib.sha256

        def encode(value: str | None) -> tuple:
            ids = codec.encode(value or "")
            digests = sha(ids).hexdigest(), sha(codec.decode(ids)).hexdigest()
            return (len(ids) // 4, *digests, ids) if keep_ids else (len(ids) // 4, *digests)

        return encode

    return add_text_columns(docs, [text], schema, make)
