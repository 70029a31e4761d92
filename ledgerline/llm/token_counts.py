"""Token counts that follow edits without encoding a text anew.

A text is cut at places where the tokenizer always starts a new token. Each
piece is a leaf of a segment tree that sums characters and tokens. An edit
descends to the leaves that it touches, encodes only these again, with a
neighbour where the cut between them is no longer safe, and updates the sums
above them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 256

# One space or line break between other characters: a token always starts here.
_CUT = re.compile(r"(?<=\S)[ \n](?=\S)")
_TREE = "struct<chars:array<int>,tokens:array<int>>"


@lru_cache(maxsize=2)
def encoding(folder: str | None = None) -> tiktoken.Encoding:
    """The tokenizer from a folder of rank files, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def leaves_of(text: str) -> list[str]:
    """The text in pieces of at least ``LEAF_CHARS`` characters, cut where tokens start."""
    leaves, at = [], 0
    while cut := _CUT.search(text, at + LEAF_CHARS):
        leaves.append(text[at:cut.start()])
        at = cut.start()
    return [*leaves, text[at:]]


class TokenTree:
    """Characters and tokens of the leaves of one text, summed upwards."""

    def __init__(self, leaves: list[str], tokens: list[int]):
        self.leaves, self.size = leaves, 1 << (len(leaves) - 1).bit_length()
        padding = [0] * (self.size - len(leaves))
        self.chars = [0] * self.size + [len(x) for x in leaves] + padding
        self.tokens = [0] * self.size + tokens + padding
        for node in range(self.size - 1, 0, -1):
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds a character, and the character's place in it."""
        node = 1
        while node < self.size:
            node *= 2
            if at >= self.chars[node] and self.chars[node + 1]:
                at -= self.chars[node]
                node += 1
        return node - self.size, at

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.leaves[leaf] = text
        node = leaf + self.size
        self.chars[node], self.tokens[node] = len(text), tokens
        while node := node // 2:
            self._add_up(node)

    def _neighbour(self, leaf: int, step: int) -> int | None:
        """The next leaf with any text in a direction."""
        leaf += step
        while 0 <= leaf < len(self.leaves):
            if self.leaves[leaf]:
                return leaf
            leaf += step
        return None

    def edit(self, start: int, end: int, text: str, tokenizer: tiktoken.Encoding) -> int:
        """Replaces the characters from start to end; returns how many were encoded again."""
        end = min(end, self.chars[1])
        first, begin = self._find(min(start, end))
        last, stop = self._find(end)
        new = self.leaves[first][:begin] + text + self.leaves[last][stop:]
        while (left := self._neighbour(first, -1)) is not None and not _CUT.match(self.leaves[left][-1] + new[:2], 1):
            first, new = left, self.leaves[left] + new
        while (right := self._neighbour(last, 1)) is not None and not _CUT.match(new[-1:] + self.leaves[right][:2], 1):
            last, new = right, new + self.leaves[right]
        for leaf in range(first + 1, last + 1):
            self._set(leaf, "", 0)
        self._set(first, new, len(tokenizer.encode_ordinary(new)))
        return len(new)


def count_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Adds ``n_tokens`` and ``token_tree``, the leaves' characters and tokens.

    Replaces columns of these names. A null or empty text has no tokens.
    """
    rest = docs.drop("n_tokens", "token_tree")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(folder)
        for batch in batches:
            trees = []
            for text in batch.column("text"):
                leaves = leaves_of(text.as_py() or "")
                trees.append({"chars": [len(x) for x in leaves], "tokens": [len(tokenizer.encode_ordinary(x)) for x in leaves]})
            ints = pa.list_(pa.int32())
            yield pa.record_batch([*batch.columns, pa.array([sum(x["tokens"]) for x in trees], pa.int64()),
                                   pa.array(trees, pa.struct({"chars": ints, "tokens": ints}))],
                                  names=[*batch.schema.names, "n_tokens", "token_tree"])

    return rest.mapInArrow(add, rest.withColumns(
        {"n_tokens": F.lit(0).cast("long"), "token_tree": F.lit(None).cast(_TREE)}).schema)


def recount_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Adds ``n_tokens_edited`` and ``n_chars_encoded`` for texts with a list of edits.

    ``docs`` holds the texts before the edits, their ``token_tree``, and
    ``edits``: an array of (start, end, text), in code points of the text
    before any edit. Edits that overlap an earlier one are joined to it: only
    what lies behind it is replaced. Null edits change nothing.
    """
    rest = docs.drop("n_tokens_edited", "n_chars_encoded")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(folder)
        for batch in batches:
            totals, encoded = [], []
            for text, tree, edits in zip(*[batch.column(c) for c in ("text", "token_tree", "edits")], strict=True):
                known, edits = tree.as_py(), edits.as_py() or []
                work = 0
                total = sum(known["tokens"])
                if edits:
                    whole, leaves, at = text.as_py() or "", [], 0
                    for size in known["chars"]:
                        leaves.append(whole[at:at + size])
                        at += size
                    changed, done, disjoint = TokenTree(leaves, known["tokens"]), 0, []
                    for edit in sorted(edits, key=lambda e: (e["start"], e["end"])):
                        disjoint.append((max(edit["start"], done), max(edit["end"], done), edit["text"] or ""))
                        done = disjoint[-1][1]
                    # From the end, so that the places of the others stay right.
                    for edit in reversed(disjoint):
                        work += changed.edit(*edit, tokenizer)
                    total = changed.tokens[1]
                totals.append(total)
                encoded.append(work)
            yield pa.record_batch([*batch.columns, pa.array(totals, pa.int64()), pa.array(encoded, pa.int64())],
                                  names=[*batch.schema.names, "n_tokens_edited", "n_chars_encoded"])

    zero = F.lit(0).cast("long")
    return rest.mapInArrow(add, rest.withColumns({"n_tokens_edited": zero, "n_chars_encoded": zero}).schema)
