"""Chat training sequences from conversations, with shared beginnings stored once.

Conversations that start with the same turns share them: sorted by their turns they form a prefix
tree in depth-first order, and each turn's tokens are written when the tree first reaches it. A
pack holds such a piece of the tree for one training step. Position ids count from the start of
the conversation, not of the pack, and each turn lists the token intervals of its ancestors, so
attention can be restricted to a turn's own conversation.

A turn is written ``<s>role``, a line break, the text and ``</s>``. Control strings inside roles
and texts are broken up with backslashes, which `unescape` takes out again. The loss covers the
texts of the assistant and nothing between them.

Packs end after ``PACK_TOKENS`` tokens or ``PACK_CONVERSATIONS`` conversations; the next one
repeats the beginning it needs, which does not count towards its tokens. So a beginning that most conversations share is still spread over
many tasks, and the memory of each stays bounded by a pack and one conversation.

Defined cases: null roles and texts are empty; turns are ordered by ``turn``, null first, then by
role and text, and repeated rows are turns of their own; equal conversations share every token.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
ASSISTANT = "assistant"
PACK_TOKENS = 8_192
PACK_CONVERSATIONS = 512
#: Packs in one stored file. Parquet is read thousands of rows at a time, which is gigabytes of packs.
PACKS_PER_FILE = 128
#: Letters of conversations that are read back before they are passed on.
READ_CHARS = 2_000_000

_CONTROL = re.compile(r"<(?=/?s>)")
_ESCAPED = re.compile(r"\\(\\|n|)")
_TURN = re.compile(r"<s>([^\n]*)\n(.*?)</s>", re.DOTALL)

_INTERVAL = pa.struct([("first", pa.int32()), ("end", pa.int32())])
PACK_TYPE = pa.schema([
    ("token_ids", pa.list_(pa.int32())), ("position_ids", pa.list_(pa.int32())),
    ("turns", pa.list_(pa.struct([
        ("first", pa.int32()), ("end", pa.int32()), ("loss", _INTERVAL),
        ("ancestors", pa.list_(_INTERVAL)), ("path", pa.list_(pa.int32()))]))),
    ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int32())])))])
_PACK_SCHEMA = (
    "token_ids array<int>, position_ids array<int>, turns array<struct<first:int,end:int,"
    "loss:struct<first:int,end:int>,ancestors:array<struct<first:int,end:int>>,"
    "path:array<int>>>, conversations array<struct<conv_id:long,last_turn:int>>")


def escape(text: str) -> str:
    """``text`` without any control string; `unescape` gives it back."""
    return _CONTROL.sub(r"<\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text)


def _tokenizer(tokenizer_file: str):
    # Spark already runs one task a core; threads in each would only take memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return tokenizer


class _Pack:
    """A part of the prefix tree in depth-first order."""

    def __init__(self, before: list[tuple[str, str]] | None = None):
        #: Turns of the conversation before this pack, and the tokens repeated from it.
        self.before, self.repeated = before or [], 0
        self.tokens: list[int] = []
        self.positions: list[int] = []
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []

    def add(self, conv_id: int | None, turns: list[tuple[str, str]], ids: dict) -> None:
        shared = 0
        while (shared < min(len(turns), len(self.path))
               and self.path[shared][0] == turns[shared]):
            shared += 1
        del self.path[shared:]
        for number, turn in enumerate(turns[shared:], shared):
            self._append(turn, *ids[turn])
            if not self.conversations and turns[:number + 1] == self.before[:number + 1]:
                self.repeated = len(self.tokens)
        self.conversations.append({"conv_id": conv_id, "last_turn": self.path[-1][1]})

    def _append(self, turn: tuple[str, str], head: list[int], body: list[int],
                tail: list[int]) -> None:
        parents = [number for _, number in self.path]
        ancestors: list[dict] = []
        position = 0
        if parents:
            above = self.turns[parents[-1]]
            ancestors = [dict(i) for i in above["ancestors"]]
            if ancestors and ancestors[-1]["end"] == above["first"]:
                ancestors[-1]["end"] = above["end"]
            else:
                ancestors.append({"first": above["first"], "end": above["end"]})
            position = sum(i["end"] - i["first"] for i in ancestors)
        first = len(self.tokens)
        self.tokens += head + body + tail
        self.positions += range(position, position + len(self.tokens) - first)
        learned = len(body) if turn[0] == ASSISTANT else 0
        self.turns.append({
            "first": first, "end": len(self.tokens), "ancestors": ancestors, "path": parents,
            "loss": {"first": first + len(head), "end": first + len(head) + learned}})
        self.path.append((turn, len(self.turns) - 1))

    def full(self) -> bool:
        return (len(self.tokens) - self.repeated >= PACK_TOKENS
                or len(self.conversations) >= PACK_CONVERSATIONS)

    def row(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{
            "token_ids": self.tokens, "position_ids": self.positions, "turns": self.turns,
            "conversations": self.conversations}], schema=PACK_TYPE)


def pack_conversations(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """Packs of token ids, position ids, turns and the conversations that end in them.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The tokenizer must reproduce
    texts exactly, as byte-level ones do.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)

        def encoded(texts: list[str]) -> list[list[int]]:
            return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        current = _Pack()
        for batch in batches:
            for at in range(0, batch.num_rows, PACK_CONVERSATIONS):
                rows = batch.slice(at, PACK_CONVERSATIONS).to_pylist()
                spoken = [[(t["role"], t["text"]) for t in r["turns"]] for r in rows]
                distinct = list(dict.fromkeys(t for turns in spoken for t in turns))
                heads = encoded([OPEN + escape(role).replace("\n", "\\n") + "\n"
                                 for role, _ in distinct])
                bodies = encoded([escape(text) for _, text in distinct])
                tail = encoded([CLOSE])[0]
                ids = {t: (h, b, tail) for t, h, b in zip(distinct, heads, bodies, strict=True)}
                for row, turns in zip(rows, spoken, strict=True):
                    current.add(row["conv_id"], turns, ids)
                    if current.full():
                        yield current.row()
                        current = _Pack(turns)
        if current.conversations:
            yield current.row()

    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    whole = (turns.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
             .agg(F.sort_array(F.collect_list(said)).alias("turns"))
             .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))))
    return (whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
            .select("conv_id", "turns").mapInArrow(pack, _PACK_SCHEMA))


def read_conversations(packs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every conversation read back from its tokens.

    ``formatted`` is the decoded sequence, ``turns`` the roles and texts parsed from it, and
    ``learned`` the text under the loss mask, unescaped.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        for batch in batches:
            for number in range(batch.num_rows):
                pack = batch.slice(number, 1).to_pylist()[0]
                tokens = pack["token_ids"]
                texts = tokenizer.decode_batch([tokens[t["first"]:t["end"]]
                                                for t in pack["turns"]], skip_special_tokens=False)
                learned = tokenizer.decode_batch(
                    [tokens[t["loss"]["first"]:t["loss"]["end"]] for t in pack["turns"]],
                    skip_special_tokens=False)
                rows, chars = [], 0
                for conversation in pack["conversations"]:
                    last = conversation["last_turn"]
                    path = [*pack["turns"][last]["path"], last]
                    formatted = "".join(texts[t] for t in path)
                    rows.append({
                        "conv_id": conversation["conv_id"], "formatted": formatted,
                        "turns": [{"role": unescape(role), "text": unescape(text)}
                                  for role, text in _TURN.findall(formatted)],
                        "learned": "".join(unescape(learned[t]) for t in path)})
                    chars += len(formatted)
                    if chars >= READ_CHARS:
                        yield pa.RecordBatch.from_pylist(rows, schema=_READ_TYPE)
                        rows, chars = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=_READ_TYPE)

    used = packs.select("token_ids", "conversations", F.transform("turns", lambda t: F.struct(
        t["first"].alias("first"), t["end"].alias("end"), t["loss"].alias("loss"),
        t["path"].alias("path"))).alias("turns"))
    return used.mapInArrow(read, "conv_id long, formatted string, "
                                  "turns array<struct<role:string,text:string>>, learned string")


_READ_TYPE = pa.schema([
    ("conv_id", pa.int64()), ("formatted", pa.string()),
    ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
    ("learned", pa.string())])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Turn counts, lengths and SHA-256 digests of conversations read back from packs."""
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return conversations.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
