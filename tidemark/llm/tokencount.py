"""Token counts that follow edits.

Each document keeps a segment tree over its text: leaves of some hundred characters that end after white space, with
their token counts, and above them the sums of pairs. No token crosses a leaf's end, so an edit re-encodes only the
leaves it touches and the one before them, and updates the sums on their way to the root.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tidemark.llm.text import text_slices
from tidemark.llm.tokens import encoder, read_tokenizer
from tidemark.session import ensure_importable

LEAF = 512
SPACE = " \t\n\r\f\v"
TREE = StructType().add("lengths", ArrayType(IntegerType())).add("sums", ArrayType(IntegerType()))
EDITS = "array<struct<start: int, removed: int, inserted: string>>"


def cut(text: str) -> list[str]:
    """Leaves of at least ``LEAF`` characters, each up to and with a white space; the last may be shorter."""
    leaves, start = [], 0
    while len(text) - start > LEAF:
        end = min((at for at in (text.find(s, start + LEAF - 1) for s in SPACE[:3]) if at >= 0), default=len(text) - 1) + 1
        leaves.append(text[start:end])
        start = end
    return [*leaves, text[start:]] if start < len(text) or not leaves else leaves


def add_up(counts: list[int]) -> list[int]:
    """Sums of a binary tree, root first: node k has the children 2k+1 and 2k+2, the leaves come last in order."""
    size = 1
    while size < len(counts):
        size *= 2
    sums = [0] * (size - 1) + list(counts) + [0] * (size - len(counts))
    for k in range(size - 2, -1, -1):
        sums[k] = sums[2 * k + 1] + sums[2 * k + 2]
    return sums


def touch(text: str, lengths: list[int], start: int, removed: int, inserted: str) -> tuple[str, int, int, list[str]]:
    """Apply one edit to a text with leaves of these lengths; ``start`` and ``removed`` are cut to the text.

    Returns the new text, the first leaf touched, the one after the last, and the leaves that take their place."""
    start = min(max(start, 0), len(text))
    stop = min(start + max(removed, 0), len(text))
    ends = list(accumulate(lengths))
    # the leaf before the edit is context: without its closing white space it would join what follows
    first = max(0, min(bisect_right(ends, start), len(ends) - 1) - 1)
    last = min(bisect_right(ends, stop), len(ends) - 1)
    leaves = cut(text[ends[first] - lengths[first]:start] + inserted + text[stop:ends[last]])
    return text[:start] + inserted + text[stop:], first, last + 1, leaves


def update(lengths: list[int], sums: list[int], first: int, end: int, leaves: list[str], counts: list[int]) -> tuple[list[int], list[int]]:
    """Lengths and sums after ``leaves`` with these token counts took the place of the leaves from ``first`` to ``end``."""
    own = (len(sums) + 1) // 2 - 1
    if len(leaves) == end - first:  # same shape: only the paths to the root change
        for k, n in enumerate(counts, own + first):
            gain = n - sums[k]
            while gain and k >= 0:
                sums[k] += gain
                k = (k - 1) // 2 if k else -1
    else:
        sums = add_up(sums[own:own + first] + counts + sums[own + end:own + len(lengths)])
    return lengths[:first] + [len(x) for x in leaves] + lengths[end:], sums


def token_trees(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` with a column ``tree`` over its whole ``text``; the first of ``tree.sums`` is the text's token count.

    A null text counts as empty and has no tokens. Every row gets its own tree; other columns stay as they are, but a
    column named ``tree`` is replaced."""
    ensure_importable()
    held, names = read_tokenizer(tokenizer), [c for c in docs.columns if c != "tree"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = encoder(held).count
        for batch in batches:
            for first, end, _, _ in text_slices(batch.column(1)):
                leaves = [cut(t) for t in batch.column(1).slice(first, end - first).to_pylist()]
                counts = count([x for own in leaves for x in own]).tolist()
                trees, at = [], 0
                for own in leaves:
                    trees.append({"lengths": [len(x) for x in own], "sums": add_up(counts[at:at + len(own)])})
                    at += len(own)
                kind = pa.struct([("lengths", pa.list_(pa.int32())), ("sums", pa.list_(pa.int32()))])
                yield pa.record_batch([batch.column(0).slice(first, end - first), pa.array(trees, kind)], ["row", "tree"])

    asked = docs.select(F.struct(*[docs[f"`{c}`"] for c in names]).alias("row"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    return asked.mapInArrow(run, asked.select("row").schema.add("tree", TREE)).select("row.*", "tree")


def recount(edited: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Apply edits in order and bring the token counts up to date.

    Takes rows (doc_id, text, tree, edits): the text before, its tree, and edits of (start, removed, inserted) in
    characters, each against the text that the one before it left. Returns doc_id, tokens_before, tokens, encoded (the
    characters encoded again), text and tree after the edits. A null text counts as empty, null edits as none, a null
    insertion as an empty one; places outside the text are moved to its ends.
    """
    ensure_importable()
    held = read_tokenizer(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = encoder(held).count
        for batch in batches:
            for first, end, _, _ in text_slices(batch.column(1)):
                part = batch.slice(first, end - first)
                texts, trees, edits = (part.column(k).to_pylist() for k in (1, 2, 3))
                lengths, sums = [t["lengths"] for t in trees], [t["sums"] for t in trees]
                before, encoded = [own[0] for own in sums], [0] * len(texts)
                # the first edits of all these texts together, then the second ones: few calls with many leaves
                for turn in range(max(len(own or []) for own in edits)):
                    touched = []
                    for i, own in enumerate(edits):
                        if own and turn < len(own):
                            change = own[turn]
                            texts[i], *leaves = touch(texts[i], lengths[i], change["start"] or 0, change["removed"] or 0, change["inserted"] or "")
                            touched.append((i, *leaves))
                    counts, at = count([leaf for *_, leaves in touched for leaf in leaves]).tolist(), 0
                    for i, first_leaf, end_leaf, leaves in touched:
                        lengths[i], sums[i] = update(lengths[i], sums[i], first_leaf, end_leaf, leaves, counts[at:at + len(leaves)])
                        encoded[i] += sum(map(len, leaves))
                        at += len(leaves)
                after = [{"lengths": a, "sums": b} for a, b in zip(lengths, sums)]
                yield pa.record_batch([part.column(0), *(pa.array(c, pa.int64()) for c in (before, [own[0] for own in sums], encoded)),
                                       pa.array(texts, pa.string()), pa.array(after, part.column(2).type)],
                                      ["doc_id", "tokens_before", "tokens", "encoded", "text", "tree"])

    return edited.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.col("tree").cast(TREE).alias("tree"),
                         F.col("edits").cast(EDITS).alias("edits")).mapInArrow(
        run, f"doc_id bigint, tokens_before bigint, tokens bigint, encoded bigint, text string, tree {TREE.simpleString()}")
