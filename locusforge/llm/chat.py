"""Chat formatting: conversations as token ids with a loss mask, and back.

Every turn reads

    <|im_start|>role
    text<|im_end|>

with a line break after it. The sequence is put together from tokens and never tokenised as a whole: role
and text are encoded apart, and the ids of the two control marks, which no text can produce, are spliced
in between. So texts can't forge a turn on the level of ids. They can't in the decoded string either:
wherever a text holds the start of a control string, ``<|`` with any number of backslashes in between, it
gets one more backslash, and reading takes it off again.

The loss mask covers the texts of the trained role and nothing else. It is kept as the positions where
it begins and ends, which are prefix sums of the segments' lengths.

Turns are encoded where they lie and meet by conversation afterwards. A conversation is written in pieces
of limited length, in order, so a task never holds a whole one, however long it is.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusforge import session

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
PIECE_TOKENS = 1 << 16


# Where byte-level tokenizers cut a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_ranks(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """The merge ranks of a byte-level tokenizer, read where the job starts. The folder defaults to the
    environment variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="ascii") as f:
        return f.read()


@functools.lru_cache(maxsize=1)
def _tokenizer(ranks: str) -> tiktoken.Encoding:
    """The tokenizer, with the first two free ids for the control marks."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    free = max(merges.values()) + 1
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={START: free, END: free + 1})


def marks(ranks: str) -> tuple[int, int]:
    """Ids of the two control marks."""
    tokenizer = _tokenizer(ranks)
    return tokenizer.encode_single_token(START), tokenizer.encode_single_token(END)


def escape(text: F.Column) -> F.Column:
    """Make control strings harmless: one backslash more between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text) if "<\\" in text else text


def _lists(values: list[np.ndarray], dtype: pa.DataType) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values) if values else [], dtype))


def format_conversations(turns: DataFrame, ranks: str, trained_role: str = TRAINED_ROLE,
                         piece_tokens: int = PIECE_TOKENS) -> DataFrame:
    """Token ids of every conversation: conv_id, piece, ids, and the half-open ranges of ids under the
    loss mask as loss_starts and loss_ends.

    ``turns`` has conv_id, turn, role and text; turns follow each other by ``turn``, and where that is
    equal or NULL by role and a hash of the text. A NULL text or role is empty, and line breaks in a role
    become spaces. Repeated rows stay, and other columns are left out. Nearly all conversations have one
    piece; a new one begins before a turn once ``piece_tokens`` are reached. The pieces of a conversation
    lie in order in one partition. ``ranks`` comes from :func:`load_ranks`.
    """
    session.ship_package(turns.sparkSession)
    start_id, end_id = marks(ranks)
    line_break = np.array(_tokenizer(ranks).encode_ordinary("\n"), np.int32)
    shared = turns.sparkSession.sparkContext.broadcast(ranks)
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            roles = batch.column("role").to_pylist()
            head_of = {role: np.array(tokenizer.encode_ordinary(role + "\n"), np.int32) for role in set(roles)}
            head_ids = [head_of[role] for role in roles]
            text_ids = [np.array(tokenizer.encode_ordinary(text), np.int32) for text in batch.column("escaped").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("conv_id", "turn", "role", "place")), _lists(head_ids, pa.int32()), _lists(text_ids, pa.int32())],
                ["conv_id", "turn", "role", "place", "head", "body"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, piece, segments, masked = None, 0, [], []

        def written() -> pa.RecordBatch:
            # The ranges of the mask are the places of its segments in the running sum of lengths.
            upto = np.cumsum([len(s) for s in segments])
            ends = upto[masked]
            begins = ends - [len(segments[k]) for k in masked] if masked else ends
            return pa.RecordBatch.from_arrays(
                [pa.array([current], batch.schema.field("conv_id").type), pa.array([piece], pa.int32()),
                 _lists([np.concatenate(segments)], pa.int32()), _lists([begins], pa.int32()), _lists([ends], pa.int32())],
                ["conv_id", "piece", "ids", "loss_starts", "loss_ends"])

        started, size = False, 0
        for batch in batches:
            convs, roles = batch.column("conv_id").to_pylist(), batch.column("role").to_pylist()
            parts = [(c.offsets.to_numpy(), c.values.to_numpy()) for c in (batch.column("head"), batch.column("body"))]
            for k, (conv, role) in enumerate(zip(convs, roles)):
                other = not started or conv != current
                if started and (other or size >= piece_tokens):
                    yield written()
                    piece, segments, masked, size = 0 if other else piece + 1, [], [], 0
                started, current = True, conv
                head, body = (values[offsets[k]:offsets[k + 1]] for offsets, values in parts)
                segments += [np.array([start_id], np.int32), head, body, np.array([end_id], np.int32), line_break]
                if role == trained_role:
                    masked.append(len(segments) - 3)
                size += len(head) + len(body) + 2 + len(line_break)
        if started:
            yield written()

    texts = turns.select("conv_id", "turn", F.translate(F.coalesce("role", F.lit("")), "\r\n", "  ").alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    encoded = texts.select("conv_id", "turn", "role", escape(F.col("text")).alias("escaped"), F.sha2("text", 256).alias("place")) \
        .mapInArrow(encode, f"conv_id {id_type}, turn {turns.schema['turn'].dataType.simpleString()}, role string, "
                            "place string, head array<int>, body array<int>")
    return (encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "place")
            .mapInArrow(assemble, f"conv_id {id_type}, piece int, ids array<int>, loss_starts array<int>, loss_ends array<int>"))


def read_back(formatted: DataFrame, ranks: str) -> DataFrame:
    """The turns that a formatted sequence holds, from its ids alone: conv_id, piece, place (of the turn in
    the piece), role, text, the text under the loss mask (NULL if the mask leaves the turn out), and
    n_chars, the length of the turn in the decoded string with its marks."""
    session.ship_package(formatted.sparkSession)
    start_id, end_id = marks(ranks)
    shared = formatted.sparkSession.sparkContext.broadcast(ranks)
    id_type = formatted.schema["conv_id"].dataType.simpleString()

    def turns_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            for k in range(batch.num_rows):
                ids, begins, ends = (batch.column(c)[k].values.to_numpy() for c in ("ids", "loss_starts", "loss_ends"))
                opened, closed = np.flatnonzero(ids == start_id), np.flatnonzero(ids == end_id)
                ranges = dict(zip((np.searchsorted(opened, begins, "right") - 1).tolist(), zip(begins.tolist(), ends.tolist())))
                decode = lambda a, b: tokenizer.decode(ids[a:b].tolist())
                turns, under_mask = [], {}
                for t, (a, b) in enumerate(zip(opened.tolist(), closed.tolist())):
                    if t in ranges:  # each id is decoded once
                        begin, end = ranges[t]
                        under_mask[t] = decode(begin, end)
                        turns.append(decode(a + 1, begin) + under_mask[t] + decode(end, b))
                    else:
                        turns.append(decode(a + 1, b))
                after = [decode(a + 1, b) for a, b in zip(closed.tolist(), [*opened[1:].tolist(), len(ids)])]
                heads = [t.split("\n", 1) for t in turns]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(c)[k].as_py()] * len(turns), batch.schema.field(c).type) for c in ("conv_id", "piece")]
                    + [pa.array(range(len(turns)), pa.int32()), pa.array([h[0] for h in heads], pa.string()),
                       pa.array([unescape(h[1]) for h in heads], pa.string()),
                       pa.array([unescape(under_mask[t]) if t in under_mask else None for t in range(len(turns))], pa.string()),
                       pa.array([len(t) + len(START) + len(END) + len(a) for t, a in zip(turns, after)], pa.int64())],
                    ["conv_id", "piece", "place", "role", "text", "trained", "n_chars"])

    return formatted.select("conv_id", "piece", "ids", "loss_starts", "loss_ends").mapInArrow(
        turns_of, f"conv_id {id_type}, piece int, place int, role string, text string, trained string, n_chars long")


def digests(turns: DataFrame) -> DataFrame:
    """One row per conversation of :func:`read_back`, which leaves their turns in order: conv_id, n_turns,
    turns_sha256 (role and text of each turn, a line break after both), loss_chars and loss_sha256 (the
    texts under the loss mask) and formatted_chars."""
    session.ship_package(turns.sparkSession)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, every, trained, counts = None, None, None, [0, 0, 0]
        for batch in batches:
            done = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "trained", "n_chars"))):
                if every is None or row[0] != conv:
                    if every is not None:
                        done.append((conv, counts[0], every.hexdigest(), counts[1], trained.hexdigest(), counts[2]))
                    conv, every, trained, counts = row[0], hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                every.update(f"{row[1]}\n{row[2]}\n".encode())
                trained.update((row[3] or "").encode())
                counts = [counts[0] + 1, counts[1] + len(row[3] or ""), counts[2] + row[4]]
            id_of = batch.schema.field("conv_id").type
            if done:
                yield _rows(done, id_of)
        if every is not None:
            yield _rows([(conv, counts[0], every.hexdigest(), counts[1], trained.hexdigest(), counts[2])], id_of)

    def _rows(rows: list[tuple], id_of: pa.DataType) -> pa.RecordBatch:
        types = [id_of, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names)

    return turns.select("conv_id", "role", "text", "trained", "n_chars").mapInArrow(
        run, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
