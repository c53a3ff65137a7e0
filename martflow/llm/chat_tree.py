"""Chat formatting with shared beginnings stored once.

Conversations that begin with the same turns form a tree. Sorted by the hashes of
their turns they come in depth-first order, so a single pass over a partition only
compares each conversation with the one before and writes the tokens of its new
turns. Each row says at which position its tokens start and which token intervals
before it they attend to. Partitions are shards of their own: beginnings that two
shards share are written once in each, and a beginning common to any number of
conversations never gathers them in one task.

The template marks turns by control strings. Where a text or role holds one, a
backslash after its first character makes it plain text, and reading removes it.
"""

from __future__ import annotations

import base64
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTROL = re.compile(r"([\[<])(\\*)(/?INST\]|/?s>)")
ESCAPED = re.compile(r"([\[<])\\(\\*)(/?INST\]|/?s>)")
TURN = re.compile(r"(?s)\[INST\] (?P<role>[^\n]*)\n(?P<text>.*?) \[/INST\]| (?P<answer>.*?)</s>")
ANSWERS = "assistant"
SPAN = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
PACKED = ("conv_id long, shard string, begin long, position long, attends array<struct<begin: long, end: long>>, "
          "ids array<int>, trained array<struct<begin: long, end: long>>")


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def template(role: str, text: str) -> tuple[str, str, str]:
    """What stands before a turn's text, the text, and what follows it."""
    if role == ANSWERS:
        return " ", escape(text), "</s>"
    line = role.replace("\\", "\\\\").replace("\n", "\\n")
    return f"[INST] {escape(line)}\n", escape(text), " [/INST]"


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn in a formatted conversation."""
    turns = []
    for m in TURN.finditer(formatted):
        if m["answer"] is not None:
            turns.append((ANSWERS, unescape(m["answer"])))
        else:
            role = re.sub(r"\\(.)", lambda c: "\n" if c[1] == "n" else c[1], unescape(m["role"]))
            turns.append((role, unescape(m["text"])))
    return turns


def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """A byte-level vocabulary from lines of base64 token and rank, without special tokens.

    The file need only exist where this is called: tasks get the vocabulary by a broadcast.
    """
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _joined(spans: list[tuple[int, int]]) -> list[dict]:
    """Spans as records, those that touch made one."""
    out: list[dict] = []
    for begin, end in spans:
        if out and out[-1]["end"] == begin:
            out[-1]["end"] = end
        elif end > begin:
            out.append({"begin": begin, "end": end})
    return out


def pack_conversations(turns: DataFrame, rank_file: str) -> DataFrame:
    """One row per conversation with the tokens that no conversation before it in its shard holds.

    ``turns`` has conv_id, turn, role and text; a null role or text is empty, a null
    turn comes first, repeated rows are turns of their own. ``begin`` is the place of
    the first new token in the shard, ``position`` its position id. Token k of the row
    has position + k and attends to all intervals ``attends`` and to the row's tokens
    up to itself. ``trained`` are the intervals, within ``ids``, of the assistant's texts.
    A row without conv_id is a conversation of its own.
    """
    vocabulary = turns.sparkSession.sparkContext.broadcast(load_encoding(rank_file))
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    whole = (rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
             .unionByName(rows.where("conv_id IS NULL").select("conv_id", F.array("turn").alias("turns"))))
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    ordered = (whole.select("conv_id", F.transform("turns", lambda t: t["role"]).alias("roles"),
                            F.transform("turns", lambda t: t["text"]).alias("texts"), path.alias("path"))
               .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, shard, begin = vocabulary.value, uuid.uuid4().hex, 0
        stack: list[tuple[tuple[str, str], int, int]] = []  # turns of the conversation before, with their tokens' place
        for batch in batches:
            for conv_id, roles, texts in zip(*(batch.column(i).to_pylist() for i in range(3))):
                wanted = list(zip(roles, texts))
                shared = next((i for i, (known, new) in enumerate(zip(stack, wanted)) if known[0] != new), min(len(stack), len(wanted)))
                del stack[shared:]
                attends = _joined([place[1:] for place in stack])
                ids: list[int] = []
                trained: list[tuple[int, int]] = []
                for role, text in wanted[shared:]:
                    start = len(ids)
                    before, body, after = map(encoding.encode_ordinary, template(role, text))
                    if role == ANSWERS:
                        trained.append((start + len(before), start + len(before) + len(body)))
                    ids += before + body + after
                    stack.append(((role, text), begin + start, begin + len(ids)))
                row = [conv_id], [shard], [begin], [sum(s["end"] - s["begin"] for s in attends)]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(x, t) for x, t in zip(row, (pa.int64(), pa.string(), pa.int64(), pa.int64()))),
                     pa.array([attends], SPAN), pa.array([ids], pa.list_(pa.int32())), pa.array([_joined(trained)], SPAN)],
                    ["conv_id", "shard", "begin", "position", "attends", "ids", "trained"])
                begin += len(ids)

    return ordered.select("conv_id", "roles", "texts").mapInArrow(run, PACKED)


def read_conversations(packed: DataFrame, rank_file: str) -> DataFrame:
    """conv_id, formatted, turns (role and text) and trained (texts under the loss mask), read from packed tokens alone."""
    vocabulary = packed.sparkSession.sparkContext.broadcast(load_encoding(rank_file))
    ordered = packed.repartition("shard").sortWithinPartitions("shard", "begin", F.size("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, current = vocabulary.value, None
        rows: list[tuple[int, list[int], list[dict]]] = []  # those that the present row may attend to
        for batch in batches:
            for conv_id, shard, begin, _, attends, ids, trained in zip(*(c.to_pylist() for c in batch.columns)):
                if shard != current:
                    current, rows = shard, []
                seen = []
                for start, tokens, spans in rows:
                    stop = max((min(a["end"], start + len(tokens)) for a in attends if a["begin"] < start + len(tokens) and a["end"] > start), default=start)
                    if stop > start:
                        seen.append((start, tokens[:stop - start], [s for s in spans if s["end"] <= stop - start]))
                rows = [*seen, (begin, ids, trained)]
                formatted = encoding.decode_bytes([t for _, tokens, _ in rows for t in tokens]).decode()
                texts = [unescape(encoding.decode_bytes(tokens[s["begin"]:s["end"]]).decode()) for _, tokens, spans in rows for s in spans]
                turns = [{"role": role, "text": text} for role, text in parse(formatted)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([conv_id], pa.int64()), pa.array([formatted]),
                     pa.array([turns], pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                     pa.array([texts], pa.list_(pa.string()))], ["conv_id", "formatted", "turns", "trained"])

    return ordered.mapInArrow(run, "conv_id long, formatted string, turns array<struct<role: string, text: string>>, trained array<string>")
