"""Document fingerprints: SimHash over word pairs, and a search for all fingerprints within a Hamming radius.

Every word pair of a text votes with its hash on each of 128 bits, for or against, as heavily as its words are long: long
words are rarer. A bit is set where the votes for it win, so the share of equal bits tells the angle between two texts'
vectors of pairs. The search cuts the bits into two blocks more than the radius. Fingerprints within the radius agree in
two blocks or more, so one table for each two blocks, keyed by their bits, brings all of them together.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text as T
from tidemark.llm.common import stored
from tidemark.session import ensure_importable

BITS = 128
#: Differing bits that a search allows, and the most it may: its tables' number grows with the square of the radius.
RADIUS = 3
WIDEST = 6
#: Letters of a pair beyond which it weighs no more. A lane of 16 bits holds the votes of this many pairs.
HEAVIEST = 15
LANE_TERMS = 65535 // HEAVIEST

PRINT = "struct<high: bigint, low: bigint>"

_CLASSES = T.word_classes()
_VALUES = T.byte_values(lower_ascii=True)


def _word_lengths(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    inside = np.concatenate([[0], np.cumsum(_CLASSES[data] != 0)])
    return np.diff(np.append(inside[starts], inside[-1]))


def simhash(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The fingerprint of each text, as two 64-bit numbers a row; zero for a text without words."""
    words, starts, first = T.run_hashes(data, offsets, _CLASSES, _VALUES)
    prints = np.zeros((len(offsets) - 1, 2), np.uint64)
    if len(words) == 0:
        return prints
    lengths = _word_lengths(data, starts)
    # a word pairs with its right neighbour; a text's last word with nothing, and counts only where it is alone
    last = np.zeros(len(words), bool)
    last[first[1:][first[1:] > first[:-1]] - 1] = True
    right = np.append(words[1:], np.uint64(0))
    right[last] = 0
    pair = T.mix(words * np.uint64(3) + right)
    weight = np.minimum(lengths + np.append(lengths[1:], 0) * ~last, HEAVIEST).astype(np.uint64)
    alone = np.zeros(len(words), bool)
    alone[first[:-1][np.diff(first) == 1]] = True
    weight[last & ~alone] = 0
    texts = np.flatnonzero(np.diff(first))
    # long texts are added up in parts, so that no lane overflows
    parts = np.union1d(first[texts], np.arange(0, len(words), LANE_TERMS))
    heads = np.searchsorted(parts, first[texts])
    most = np.add.reduceat(np.add.reduceat(weight, parts), heads)
    lane = np.uint64(0x0001000100010001)
    for half, hashes in enumerate((pair, T.mix(pair + np.uint64(1)))):
        for shift in range(16):
            votes = np.add.reduceat(((hashes >> np.uint64(shift)) & lane) * weight, parts)
            for k in range(0, 64, 16):
                won = 2 * np.add.reduceat((votes >> np.uint64(k)) & np.uint64(0xFFFF), heads) > most
                prints[texts, half] |= won.astype(np.uint64) << np.uint64(k + shift)
    return prints


def fingerprint(text: F.Column) -> F.Column:
    """The fingerprint of a text column, as a struct of two bigints. Equal texts have equal fingerprints; a null, empty or
    blank text has zeros. Words are runs of characters other than white space, A-Z in lower case; a lone word votes by itself."""
    ensure_importable()

    @F.arrow_udf(PRINT)
    def of(texts: pa.Array) -> pa.Array:
        parts = [simhash(data, offsets) for _, _, data, offsets in T.text_slices(texts)]
        prints = np.concatenate([np.zeros((0, 2), np.uint64), *parts]).view(np.int64)
        return pa.StructArray.from_arrays([pa.array(prints[:, 0]), pa.array(prints[:, 1])], ["high", "low"])

    return of(text)


def as_text(printed: F.Column) -> F.Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(printed["high"]), 16, "0"), F.lpad(F.hex(printed["low"]), 16, "0")))


def distance(a: F.Column, b: F.Column) -> F.Column:
    """Bits in which two fingerprints differ."""
    return F.bit_count(a["high"].bitwiseXOR(b["high"])) + F.bit_count(a["low"].bitwiseXOR(b["low"]))


def likeness(a: F.Column, b: F.Column) -> F.Column:
    """The cosine of two texts' word pairs as their fingerprints tell it: 1 for equal ones, 0 for unrelated ones."""
    return F.greatest(F.cos(distance(a, b) * F.lit(np.pi / BITS)), F.lit(0.0))


def _kept_bits(printed: F.Column, bits: int) -> list[F.Column]:
    """Both numbers of a fingerprint with only the given bits left."""
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    return [printed[half].bitwiseAND(F.lit(signed(bits >> shift & (1 << 64) - 1))) for half, shift in (("high", 64), ("low", 0))]


def near_fingerprints(asked: DataFrame, held: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs of different values of ``print`` within ``radius`` bits: print (of ``asked``), near (of ``held``),
    distance, and n, the rows of ``held`` with that fingerprint.

    Equal fingerprints count once, however many rows have them, and each pair comes from the first table that holds it.
    Joins are on the tables' keys, so a key with very many fingerprints is split by adaptive execution. Null fingerprints
    are near to nothing. ``radius`` may be at most 6.
    """
    if not 0 <= radius <= WIDEST:
        raise ValueError(f"radius must be from 0 to {WIDEST}, not {radius}")
    cuts = [BITS * k // (radius + 2) for k in range(radius + 3)]
    blocks = [(1 << z) - (1 << a) for a, z in zip(cuts, cuts[1:])]
    tables = list(itertools.combinations(range(len(blocks)), 2))

    def keyed(rows: DataFrame, name: str) -> DataFrame:
        keys = [F.struct(F.lit(t).alias("table"), F.xxhash64(F.lit(t), *_kept_bits(F.col(name), blocks[a] | blocks[b])).alias("key"))
                for t, (a, b) in enumerate(tables)]
        return rows.select("*", F.inline(F.array(*keys)))

    asked = asked.select("print").where("print is not null").distinct()
    held = held.where("print is not null").groupBy(F.col("print").alias("near")).agg(F.count("*").alias("n"))
    # the first two equal blocks say which table a pair belongs to
    same = lambda bits: F.array(*_kept_bits(F.col("print"), bits)) == F.array(*_kept_bits(F.col("near"), bits))
    equal = F.array_compact(F.array(*[F.when(same(bits), k) for k, bits in enumerate(blocks)]))
    first = F.array_position(F.array(*[F.lit(a * len(blocks) + b) for a, b in tables]),
                             F.element_at(equal, 1) * len(blocks) + F.element_at(equal, 2)) - 1
    apart = distance(F.col("print"), F.col("near"))
    return (keyed(asked, "print").join(keyed(held, "near").drop("table"), "key")
            .where((apart > 0) & (apart <= radius)).where(first == F.col("table"))
            .select("print", "near", apart.alias("distance"), "n"))


def count_near(docs: DataFrame, asked: F.Column, radius: int = RADIUS) -> DataFrame:
    """``docs`` (with a column print) and n_near: how many other rows have a fingerprint within ``radius`` bits; null for
    the rows that ``asked`` leaves out."""
    asked = F.coalesce(asked, F.lit(False))
    few = docs.where(asked)
    near = near_fingerprints(few, docs, radius).groupBy("print").agg(F.sum("n").alias("n"))
    same = docs.join(few.select("print").distinct(), "print", "left_semi").groupBy("print").agg(F.count("*").alias("n"))
    around = near.union(same).groupBy("print").agg((F.sum("n") - 1).alias("n_near"))
    return few.join(around, "print", "left").select(*docs.columns, "n_near").unionByName(
        docs.where(~asked).withColumn("n_near", F.lit(None).cast("bigint")))


def compare_versions(docs: DataFrame, edited: str = "edited", following: str = "following") -> DataFrame:
    """Fingerprint every whole text (doc_id, text) and tell its likeness to its edited version and to another document.

    Returns per row doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next, and n_near: how
    many other rows have a fingerprint within three bits, for the documents whose id is divisible by 50, which the search asks
    for; null for all others. Null texts count as empty; repeated rows and rows without an id each get their own result.
    Other columns are ignored, and an empty table gives an empty one.
    """
    text, changed, other = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", edited, following))
    prints = stored(docs.select("doc_id", F.char_length(text).cast("bigint").alias("n_chars"), F.sha2(changed.cast("binary"), 256).alias("edited_sha256"),
                                fingerprint(text).alias("print"), fingerprint(changed).alias("edited"), fingerprint(other).alias("other")), "fingerprints")
    return count_near(prints, F.col("doc_id") % 50 == 0).select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("print")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited")).alias("near_edited"), likeness(F.col("print"), F.col("other")).alias("near_next"), "n_near")
