"""Chat training data as prefix trees: turns that conversations share appear once.

Conversations are sorted by their turns, so those with equal beginnings are
neighbours.  A sequence holds a tree of turns depth first: each turn's tokens
once, with the position they have in their own conversation and the intervals
of ancestor tokens that they may attend to.  A sequence is closed at a
conversation's end once it is full, and the next one repeats only the turns
that its first conversation needs.

A turn reads ``### Role: text</turn>`` and a line break.  Backslashes put into
roles and texts break up control strings, and reading takes them out again.
"""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.workers import send

SEQUENCE_TOKENS = 8192
CONVERSATIONS_PER_SEQUENCE = 2000
TRAINED_ROLES = ("assistant",)
END = "</turn>\n"
#: How the vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NODE = "parent:int,start:int,text_start:int,text_end:int,end:int,position:int,trained:boolean,attends:array<struct<start:int,end:int>>"
SEQUENCE_SCHEMA = f"tokens array<int>, position_ids array<int>, nodes array<struct<{NODE}>>, conversations array<struct<conv_id:long,leaf:int>>"


def rank_text(path: str | None = None) -> bytes:
    """A byte-level vocabulary as ranked tokens: ``path``, or
    ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    known = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})


def escape(text: str) -> str:
    """``text`` without a whole ``</turn>`` or ``###``; ``unescape`` restores it."""
    return re.sub(r"#(?=##)", r"#\\", text.replace("\\", "\\\\").replace("</turn>", r"<\/turn>"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def heading(role: str) -> str:
    return f"### {escape(role[:1].upper() + role[1:] if role[:1].islower() else '=' + role)}".replace(": ", ":\\ ") + ": "


def read_turn(text: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    role, _, rest = text.removeprefix("### ").partition(": ")
    role = unescape(role)
    role = role[1:] if role.startswith("=") else role[:1].lower() + role[1:]
    return role, unescape(rest.removesuffix(END))


def gathered(rows: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``turns`` in order of ``turn``,
    and ``path``, a hash per turn.  Null roles and texts are empty; turns of
    equal number are ordered by role and text."""
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    turns = F.array_sort(F.collect_list(F.struct("turn", *text))).alias("turns")
    found = rows.groupBy("conv_id").agg(turns)
    return found.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))


class Tree:
    """One sequence under construction."""

    def __init__(self) -> None:
        self.tokens: list[int] = []
        self.positions: list[int] = []
        self.nodes: list[dict] = []
        self.conversations: list[dict] = []

    def add(self, parent: int, parts: list[list[int]], trained: bool) -> int:
        """Append a turn of heading, text and end tokens below ``parent`` (-1: a first turn)."""
        above = self.nodes[parent] if parent >= 0 else None
        first = above["position"] + above["end"] - above["start"] if above else 0
        start = len(self.tokens)
        for part in parts:
            self.tokens += part
        self.positions += range(first, first + len(self.tokens) - start)
        attends = list(above["attends"]) + [{"start": above["start"], "end": above["end"]}] if above else []
        if len(attends) > 1 and attends[-2]["end"] == attends[-1]["start"]:
            attends[-2:] = [{"start": attends[-2]["start"], "end": attends[-1]["end"]}]
        text = start + len(parts[0])
        self.nodes.append({"parent": parent, "start": start, "text_start": text, "text_end": text + len(parts[1]), "end": len(self.tokens),
                           "position": first, "trained": trained, "attends": attends})
        return len(self.nodes) - 1

    def row(self) -> pd.DataFrame:
        return pd.DataFrame({"tokens": [np.array(self.tokens, np.int32)], "position_ids": [np.array(self.positions, np.int32)],
                             "nodes": [self.nodes], "conversations": [self.conversations]})


def format_conversations(rows: DataFrame, vocabulary: str | None = None, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Turn ``rows`` (``conv_id``, ``turn``, ``role``, ``text``) into sequences.

    Each has ``tokens``, ``position_ids``, ``nodes`` (turns: parent, token
    range, range of the text, whether it is trained on, and the intervals of
    earlier tokens it attends to besides its own) and ``conversations`` (id and
    last turn).  A sequence is closed when it reaches ``max_tokens``; a
    conversation is never cut.  Rows without a ``conv_id`` form one conversation.
    """
    sent = send(rows, rank_text(vocabulary))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tokenizer(sent.value).encode_ordinary
        tree, branch = Tree(), []
        for batch in batches:
            for conv_id, path, turns in zip(batch["conv_id"], batch["path"], batch["turns"]):
                if len(tree.tokens) >= max_tokens or len(tree.conversations) >= CONVERSATIONS_PER_SEQUENCE:
                    yield tree.row()
                    tree, branch = Tree(), []
                shared = 0
                while shared < min(len(branch), len(path)) and branch[shared][0] == path[shared]:
                    shared += 1
                del branch[shared:]
                for key, turn in zip(path[shared:], turns[shared:]):
                    parts = [encode(heading(turn["role"])), encode(escape(turn["text"])), encode(END)]
                    branch.append((key, tree.add(branch[-1][1] if branch else -1, parts, turn["role"] in TRAINED_ROLES)))
                tree.conversations.append({"conv_id": None if pd.isna(conv_id) else int(conv_id), "leaf": branch[-1][1]})
        if tree.conversations:
            yield tree.row()

    # The id keeps many equal conversations from ending up in one partition.
    ordered = gathered(rows).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ordered.select("conv_id", "path", "turns").mapInPandas(build, SEQUENCE_SCHEMA)


def read_conversations(sequences: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The conversations that ``sequences`` hold, decoded from their tokens:
    ``conv_id``, ``turns`` (role, text), ``trained_text`` (all text under the
    loss mask) and ``formatted``, the conversation as a model sees it."""
    sent = send(sequences, rank_text(vocabulary))
    schema = "conv_id long, turns array<struct<role:string,text:string>>, trained_text string, formatted string"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decode = tokenizer(sent.value).decode
        for batch in batches:
            for tokens, nodes, conversations in zip(batch["tokens"], batch["nodes"], batch["conversations"]):
                tokens = tokens.tolist()
                text = [decode(tokens[n["start"] : n["end"]]) for n in nodes]
                trained = [unescape(decode(tokens[n["text_start"] : n["text_end"]])) if n["trained"] else "" for n in nodes]
                turns, found = [dict(zip(("role", "text"), read_turn(t))) for t in text], []
                for conversation in conversations:
                    at, chain = conversation["leaf"], []
                    while at >= 0:
                        chain.append(at)
                        at = nodes[at]["parent"]
                    chain.reverse()
                    found.append((conversation["conv_id"], [turns[n] for n in chain], "".join(trained[n] for n in chain), "".join(text[n] for n in chain)))
                    if len(found) >= 100:
                        yield pd.DataFrame(found, columns=["conv_id", "turns", "trained_text", "formatted"]).astype({"conv_id": "Int64"})
                        found = []
                yield pd.DataFrame(found, columns=["conv_id", "turns", "trained_text", "formatted"]).astype({"conv_id": "Int64"})

    return sequences.select("tokens", "nodes", "conversations").mapInPandas(read, schema)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Lengths and hashes of ``read_conversations``: enough to compare two corpora."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return conversations.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained_text").cast("long").alias("loss_chars"), F.sha2("trained_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
