"""Byte-level BPE encoding and decoding of whole texts with a public tokenizer's vocabulary.

Distinct pieces of text are merged together: an index maps every mergeable pair of tokens to all
its positions, the active ranks are applied in ascending order, and each merge updates only the
lists of the pairs that it makes. Pieces already merged are remembered within a task.
"""

from __future__ import annotations

import functools
import gc
import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from locusforge import session
from locusforge.llm.hashing import doc_slices

# The split pattern of byte-level BPE tokenizers, with white space as Unicode defines it.
SPACE = r"\p{White_Space}"
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|{SPACE}+(?!\P{{White_Space}})|{SPACE}+")
UNEVEN = re.compile(r"[ \n](?:\s|\Z)")
# How many encoded pieces a task remembers, and how long they may be.
KEPT = 300_000
KEPT_CHARS = 64


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte: visible Latin-1
    characters stand for themselves, the other bytes for the letters from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Vocabulary, merge ranks and special tokens of one tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in vocab.items():
            self.bytes_of[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.first = [vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        made = {vocab[c]: -1 for c in letters}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, new = vocab[left], vocab[right], vocab[left + right]
            if made.get(a, rank) >= rank or made.get(b, rank) >= rank:
                raise ValueError(f"merge {rank} uses a token that no earlier merge makes")
            made.setdefault(new, rank)
            self.merges[a, b] = (rank, new)
        self.pairs = [(*pair, new) for pair, (_, new) in self.merges.items()]
        self.split_special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) \
            if self.special else None
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.starts: dict[str, tuple[int, ...]] = {}
        self.words: dict[str, tuple[int, ...]] = {}

    def merge(self, pieces: list[str]) -> list[tuple[int, ...]]:
        """Tokens of every piece, by one pair index over all of them."""
        tokens: list[int] = []
        ends = []
        for piece in pieces:
            tokens += [self.first[b] for b in piece.encode()]
            tokens.append(-1)  # no pair reaches across pieces
            ends.append(len(tokens))
        n = len(tokens)
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        merge_of = self.merges.get
        places: dict[int, list[int]] = {}  # rank of a pair: its positions
        for i, merge in enumerate(map(merge_of, zip(tokens, tokens[1:]))):
            if merge:
                if merge[0] in places:
                    places[merge[0]].append(i)
                else:
                    places[merge[0]] = [i]
        active = list(places)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            a, b, new = self.pairs[rank]
            at = places.pop(rank)
            if len(at) > 1:
                at.sort()
            for i in at:
                j = after[i]
                if tokens[i] != a or j >= n or tokens[j] != b:
                    continue  # an earlier merge took one of the two
                tokens[i], tokens[j] = new, -2
                k = after[i] = after[j]
                left = before[i]
                if k < n:
                    before[k] = i
                    merge = merge_of((new, tokens[k]))
                    if merge:
                        if merge[0] in places:
                            places[merge[0]].append(i)
                        else:
                            places[merge[0]] = [i]
                            heapq.heappush(active, merge[0])
                if left >= 0:
                    merge = merge_of((tokens[left], new))
                    if merge:
                        if merge[0] in places:
                            places[merge[0]].append(left)
                        else:
                            places[merge[0]] = [left]
                            heapq.heappush(active, merge[0])
        out, start = [], 0
        for end in ends:
            out.append(tuple([t for t in tokens[start:end] if t >= 0]))
            start = end
        return out

    def _learn(self, known: dict[str, tuple[int, ...]], chunks: set[str], lead: str) -> None:
        """Add the tokens of ``lead + chunk`` for every chunk that ``known`` lacks."""
        new = [c for c in chunks if c not in known]
        if not new:
            return
        parts = [PIECES.findall(lead + c) for c in new]
        pieces = [p for p in {*chain.from_iterable(parts)} if p not in self.pieces]
        self.pieces.update(zip(pieces, self.merge(pieces), strict=True))
        for c, p in zip(new, parts, strict=True):
            known[c] = self.pieces[p[0]] if len(p) == 1 else (*chain.from_iterable(map(self.pieces.__getitem__, p)),)
        for p in pieces:
            if len(p) > KEPT_CHARS:
                del self.pieces[p]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of whole texts; strings of special tokens become their ids.

        No piece reaches across a space or line break that a visible character follows, so texts
        are cut there and each distinct chunk is encoded once.
        """
        for known in (self.pieces, self.starts, self.words):
            if len(known) > KEPT:
                known.clear()
        # Per text: lines as (chunk before the first space, chunks after spaces), and special ids.
        laid_out: list[list[tuple[str, list[str]] | int]] = []
        for text in texts:
            parts: list[tuple[str, list[str]] | int] = []
            at = 0
            if any(s in text for s in self.special):
                for m in self.split_special.finditer(text):
                    parts += [*self._lines(text[at:m.start()]), self.special[m[0]]]
                    at = m.end()
            laid_out.append(parts + self._lines(text[at:]))
        lines = [p for parts in laid_out for p in parts if isinstance(p, tuple)]
        starts = {first for first, _ in lines}
        words = set().union(*(rest for _, rest in lines))
        self._learn(self.starts, starts, "")
        self._learn(self.words, words, " ")
        out = []
        for parts in laid_out:
            ids: list[int] = []
            for part in parts:
                if isinstance(part, tuple):
                    ids += self.starts[part[0]]
                    ids += chain.from_iterable(map(self.words.__getitem__, part[1]))
                else:
                    ids.append(part)
            out.append(ids)
        for known, chunks in ((self.starts, starts), (self.words, words)):
            for c in chunks:
                if len(c) > KEPT_CHARS:
                    del known[c]
        return out

    def _lines(self, text: str) -> list[tuple[str, list[str]] | int]:
        """Lines cut at their spaces, with the token of the line break between them. A text where
        white space or the end follows a space or line break stays one chunk."""
        if UNEVEN.search(text):
            return [(text, [])]
        out: list[tuple[str, list[str]] | int] = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            out += [(first, rest), self.first[10]]
        return out[:-1]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def load_codec(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The definition of a tokenizer, read where the job starts. The folder defaults to the
    environment variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@functools.lru_cache(maxsize=1)
def _codec(definition: str) -> Codec:
    """The codec of a Python worker, kept with its encoded pieces from one task to the next. Its
    many small tuples hold no cycles, so the garbage collector need not visit them."""
    codec = Codec(definition)
    gc.disable()
    return codec


def _per_text(docs: DataFrame, definition: str, schema: str, values) -> DataFrame:
    session.ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for part in doc_slices(batch, most=1 << 20):
                texts = [t or "" for t in part.column("text").to_pylist()]
                columns = values(codec, texts)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns.values()],
                                                 ["doc_id", *columns])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, {schema}")


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """Token ids of every text: doc_id, ids. A null or empty text has no ids; repeated rows stay."""
    return _per_text(docs, definition, "ids array<int>",
                     lambda codec, texts: {"ids": pa.array(codec.encode(texts), pa.list_(pa.int32()))})


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """Texts of token ids (columns doc_id, ids): doc_id, text. Null ids give an empty text."""
    session.ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            texts = [codec.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(
        run, f"doc_id {dict(encoded.dtypes)['doc_id']}, text string")


def roundtrip_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Encode and decode every text in one pass and keep digests of both results.

    Returns doc_id, n_tokens, ids_sha256 (decimal ids joined by commas) and decoded_sha256. A null
    text counts as empty; repeated rows stay; other columns are not read.
    """
    def digests(codec: Codec, texts: list[str]) -> dict[str, pa.Array]:
        if not hasattr(codec, "decimal"):
            codec.decimal = [str(i) for i in range(len(codec.bytes_of))]
        encoded = codec.encode(texts)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        return {
            "n_tokens": pa.array([len(ids) for ids in encoded], pa.int64()),
            "ids_sha256": pa.array([digest(",".join(map(codec.decimal.__getitem__, ids))) for ids in encoded]),
            "decoded_sha256": pa.array([digest(codec.decode(ids)) for ids in encoded]),
        }

    return _per_text(docs, definition, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", digests)
