"""Near-duplicate embeddings by lattice hashing and exact cosine.

Each of several random projections, one for each table, maps a unit vector to eight dimensions, and the nearest point of the E8 lattice
is its cell there. Vectors meet when one's cell is among the other's own cell and its ``PROBES`` nearest neighbouring
cells. A pair at exactly the linking cosine meets in at least one table with a probability of about ``RECALL``, closer
pairs more often. The more vectors there are, the finer the cells and the more the tables, so that the strangers a vector
meets grow with about the square root of the rows.

Dense groups are never compared pair by pair. A vector joins the ball around the smallest nearby vector whose angle is
at most half the linking angle, so all members of a ball are linked by the triangle inequality. Two balls are compared
by their centres first: often all or none of their members are linked. Only what remains open is compared member by
member, in blocks.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import connected_components, stored
from tidemark.llm.text import as_binary, as_lists, mix
from tidemark.session import ensure_importable

PROBES = 12
#: Chance that a pair at exactly the linking cosine meets in some table.
RECALL = 0.99
#: Widths of the projections against the lattice to choose from; wider means fewer strangers in a cell, and fewer neighbours.
SPREADS = (0.7, 0.85, 1.0, 1.15, 1.3, 1.5, 1.75, 2.0)
#: Vectors compared with one other at a time.
BLOCK = 256


def lattice_roots() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of +-1, or eight of +-1/2 with an even number of minus signs."""
    whole = [[a if k == i else b if k == j else 0 for k in range(8)]
             for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    half = [signs for signs in itertools.product((0.5, -0.5), repeat=8) if sum(x < 0 for x in signs) % 2 == 0]
    return np.array(whole + [list(x) for x in half], np.float64)


def _even_point(y: np.ndarray) -> np.ndarray:
    """Nearest whole-numbered points with an even sum: round, and where the sum is odd turn the worst entry."""
    point = np.rint(y)
    odd = np.flatnonzero(point.sum(1) % 2)
    worst = np.abs(y - point)[odd].argmax(1)
    point[odd, worst] += np.where(y[odd, worst] >= point[odd, worst], 1.0, -1.0)
    return point


def lattice_points(y: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row: the better of the even whole points and the same shifted by a half."""
    whole, half = _even_point(y), _even_point(y - 0.5) + 0.5
    closer = ((y - whole) ** 2).sum(1) <= ((y - half) ** 2).sum(1)
    return np.where(closer[:, None], whole, half)


_ROOTS = lattice_roots()


def _cell_keys(points: np.ndarray, table: int, dims: int) -> np.ndarray:
    keys = np.full(points.shape[:-1], table * 65536 + dims, np.uint64)
    steps = (points * 2).astype(np.int64).view(np.uint64)
    for k in range(8):
        keys = mix(keys + steps[..., k])
    return keys.view(np.int64)


def _neighbours(y: np.ndarray, point: np.ndarray) -> np.ndarray:
    """The lattice points around ``point`` that lie nearest to ``y``."""
    return point[:, None, :] + _ROOTS[np.argpartition(-((y - point) @ _ROOTS.T), PROBES, axis=1)[:, :PROBES]]


@dataclass(frozen=True)
class Tables:
    """How many tables there are, and how widely vectors are spread over the cells of each."""
    number: int
    spread: float


def choose_tables(n_vectors: int, least: float) -> Tables:
    """The tables that find pairs at cosine ``least`` among so many vectors with the least work: cells to look up and
    strangers met there, for each vector.

    The projections of two unit vectors are normal numbers correlated by their cosine, whatever the vectors' length. So the
    chance to meet is measured on random pairs at exactly that cosine, in eight dimensions.
    """
    rng = np.random.default_rng(8)
    a = rng.standard_normal((4000, 8))
    b = least * a + math.sqrt(1 - least ** 2) * rng.standard_normal(a.shape)
    choices = []
    for spread in SPREADS:
        ya, yb = a * spread, b * spread
        pa_, pb_ = lattice_points(ya), lattice_points(yb)
        met = ((pa_ == pb_).all(1) | (_neighbours(ya, pa_) == pb_[:, None]).all(2).any(1)
               | (_neighbours(yb, pb_) == pa_[:, None]).all(2).any(1)).mean()
        if met < 0.02 and choices:
            break  # too rare to measure, and too many tables
        number = math.ceil(math.log(1 - RECALL) / math.log(1 - min(max(met, 0.02), 0.999)))
        looked_up = number * (1 + PROBES)
        strangers = n_vectors * looked_up * (4 * math.pi * spread ** 2) ** -4  # a cell of this lattice has volume 1
        choices.append((looked_up + strangers, number, spread))
    _, number, spread = min(choices)
    return Tables(number, spread)


def cells(units: np.ndarray, tables: Tables) -> tuple[np.ndarray, np.ndarray]:
    """For each unit vector its cell in every table, and the neighbouring cells to probe."""
    n, dims = units.shape
    own, near = np.empty((n, tables.number), np.int64), np.empty((n, tables.number * PROBES), np.int64)
    rng = np.random.default_rng(dims)
    for t in range(tables.number):
        y = units @ (rng.standard_normal((dims, 8)) * tables.spread)
        point = lattice_points(y)
        own[:, t] = _cell_keys(point, t, dims)
        near[:, t * PROBES:(t + 1) * PROBES] = _cell_keys(_neighbours(y, point), t, dims)
    return own, near


def _signs(units: np.ndarray) -> np.ndarray:
    """64 sides of random planes as bits: the share of unequal bits estimates the angle."""
    sides = units @ np.random.default_rng(units.shape[1] + 1000).standard_normal((units.shape[1], 64)) > 0
    return np.packbits(sides, axis=1).view(np.int64).ravel()


def _code_batches(batches: Iterator[pa.RecordBatch], tables: Tables) -> Iterator[pa.RecordBatch]:
    names = ["vec_id", "unit", "signs", "cells", "near"]
    for batch in batches:
        for first in range(0, batch.num_rows, 1024):
            part = batch.slice(first, 1024)
            lists = part.column(1)
            lengths = np.array(lists.value_lengths())
            values = np.array(lists.flatten(), np.float64)
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            for dims in np.unique(lengths):
                rows = np.flatnonzero(lengths == dims)
                vectors = values[offsets[rows][:, None] + np.arange(dims)]
                largest = np.abs(vectors).max(1, keepdims=True)  # first, so that squares neither vanish nor overflow
                units = vectors / largest
                units /= np.sqrt((units ** 2).sum(1, keepdims=True))
                own, near = cells(units, tables)
                yield pa.record_batch([part.column(0).take(pa.array(rows)), as_binary(units), pa.array(_signs(units)),
                                       as_lists(own), as_lists(near)], names)


def _cosines(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Cosine of each pair of unit vectors held as binary doubles."""
    return np.array([float(np.frombuffer(x.as_buffer(), np.float64) @ np.frombuffer(y.as_buffer(), np.float64))
                     for x, y in zip(a, b)], np.float64)


def _cosine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(_cosines(batch.column(2), batch.column(3)))],
                              ["a", "b", "cosine"])


def _count_batches(least: float):
    """Links of one vector into a block of others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = []
            for one, block in zip(batch.column(3), batch.column(4)):
                unit = np.frombuffer(one.as_buffer(), np.float64)
                others = np.frombuffer(b"".join(block.as_py()), np.float64).reshape(-1, len(unit))
                counts.append(int(np.count_nonzero(others @ unit >= least)))
            yield pa.record_batch([batch.column(0), batch.column(1), batch.column(2), pa.array(counts, pa.int64())],
                                  ["vec_id", "a", "b", "n"])
    return run


def _bits(angle: float) -> float:
    return 64 * angle / math.pi


def _with_units(pairs: DataFrame, units: DataFrame) -> DataFrame:
    """Cosine of each pair (a, b)."""
    left = units.select(F.col("vec_id").alias("a"), F.col("unit").alias("unit_a"))
    right = units.select(F.col("vec_id").alias("b"), F.col("unit").alias("unit_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "unit_a", "unit_b").mapInArrow(
        _cosine_batches, "a bigint, b bigint, cosine double")


def linked_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Link vectors (vec_id, embedding) whose cosine is ``least`` or more, between 0 and 1.

    Returns one row per input row: vec_id, n_links (other vectors linked directly), component_id (smallest vec_id
    reachable over links) and kept (vec_id = component_id). A vector that is null, empty, zero or holds a null or
    non-finite component links with nothing, as do vectors of different lengths with each other. Rows that repeat a
    vec_id are one vector, the smallest of their usable embeddings; a row with a null vec_id links with nothing and is
    kept. Other columns are ignored; an empty table gives an empty result.
    """
    ensure_importable()
    wide, half = math.acos(least), math.acos(least) / 2 - 1e-7
    tables = choose_tables(vectors.count(), least)
    given = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = given.where(F.col("vec_id").isNotNull() & F.forall("embedding", sound) & F.exists("embedding", lambda x: x != 0))
    coded = stored(usable.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).mapInArrow(
        lambda batches: _code_batches(batches, tables), "vec_id bigint, unit binary, signs bigint, cells array<bigint>, near array<bigint>"), "lattice-codes")
    units = coded.select("vec_id", "unit")
    apart = lambda x, y: F.bit_count(F.col(x).bitwiseXOR(F.col(y)))

    # balls: the smallest vector in one of the own cells that is near enough to link all who choose it
    own = coded.select("vec_id", "signs", F.explode("cells").alias("cell"))
    heads = own.groupBy("cell").agg(F.min("vec_id").alias("head"), F.min_by("signs", "vec_id").alias("head_signs"))
    near_heads = (own.join(heads, "cell").where((F.col("head") < F.col("vec_id")) & (apart("signs", "head_signs") <= int(_bits(half)) + 9))
                  .select(F.col("vec_id").alias("a"), F.col("head").alias("b")).distinct())
    chosen = _with_units(near_heads, units).where(F.col("cosine") >= math.cos(half)).groupBy("a").agg(F.min("b").alias("b"))
    chosen = stored(chosen, "balls")
    onward = chosen.join(chosen.select(F.col("a").alias("b"), F.col("b").alias("c")), "b").select("a", F.col("c").alias("b"))
    further = _with_units(onward, units).where(F.col("cosine") >= math.cos(half))
    centre = stored(chosen.select("a", "b").unionByName(further.select("a", "b")).groupBy("a").agg(F.min("b").alias("ball")), "balls")
    balls = coded.select("vec_id", "signs").join(centre, F.col("vec_id") == F.col("a"), "left").select(
        "vec_id", F.coalesce("ball", "vec_id").alias("ball"))
    reach = _with_units(centre.select("a", F.col("ball").alias("b")), units).select(
        F.col("a").alias("vec_id"), F.acos(F.least(F.lit(1.0), "cosine")).alias("angle"))
    members = stored(balls.join(reach, "vec_id", "left").na.fill({"angle": 0.0}), "ball-members")
    shape = stored(members.groupBy("ball").agg(F.count("*").alias("size"), F.max("angle").alias("radius")).join(
        coded.select(F.col("vec_id").alias("ball"), "signs"), "ball"), "ball-shapes")

    # pairs of balls that meet in a cell; each ball appears once in a cell, whatever its size
    of_ball = coded.join(members.select("vec_id", "ball"), "vec_id")
    at = of_ball.select("ball", F.explode("cells").alias("cell")).distinct().join(shape, "ball")
    probing = of_ball.select("ball", F.explode(F.concat("cells", "near")).alias("cell")).distinct().join(shape, "ball")
    probing = probing.select("cell", *[F.col(c).alias(f"{c}_b") for c in ("ball", "signs", "radius")])
    slack = (F.col("radius") + F.col("radius_b")) * (64 / math.pi) + int(_bits(wide)) + 12
    met = (at.join(probing, "cell").where((F.col("ball") != F.col("ball_b")) & (apart("signs", "signs_b") <= slack))
           .select(F.least("ball", "ball_b").alias("a"), F.greatest("ball", "ball_b").alias("b")).distinct())
    sizes = lambda x: shape.select(F.col("ball").alias(x), F.col("size").alias(f"size_{x}"), F.col("radius").alias(f"radius_{x}"))
    between = _with_units(met, units).join(sizes("a"), "a").join(sizes("b"), "b")
    angle, spread = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "cosine"))), F.col("radius_a") + F.col("radius_b")
    single = (F.col("size_a") == 1) & (F.col("size_b") == 1) & (spread == 0)
    verdict = (F.when(single, F.when(F.col("cosine") >= least, "all").otherwise("none"))
               .when(angle + spread <= wide - 1e-7, "all").when(angle - spread > wide + 1e-7, "none").otherwise("some"))
    between = stored(between.withColumn("linked", verdict).where("linked <> 'none'"), "ball-pairs")
    both = between.select("a", "b", "size_a", "size_b", "linked").unionByName(
        between.select(F.col("b").alias("a"), F.col("a").alias("b"), F.col("size_b").alias("size_a"), F.col("size_a").alias("size_b"), "linked"))
    sure = both.where("linked = 'all'").groupBy(F.col("a").alias("ball")).agg(F.sum("size_b").alias("sure"))

    # what is open is counted member by member against blocks of the other ball
    open_pairs = both.where("linked = 'some'").select("a", "b")
    open_members = members.join(open_pairs.select(F.col("a").alias("ball")).distinct(), "ball", "left_semi").join(units, "vec_id")
    chunk = F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("size") / F.lit(float(BLOCK))))
    blocks = (open_members.join(shape.select("ball", "size"), "ball").groupBy(F.col("ball").alias("b"), chunk.alias("chunk"))
              .agg(F.collect_list("unit").alias("block")))
    counted = stored(open_pairs.join(open_members.select(F.col("ball").alias("a"), "vec_id", "unit"), "a").join(blocks, "b")
                     .select("vec_id", "a", "b", "unit", "block")
                     .mapInArrow(_count_batches(least), "vec_id bigint, a bigint, b bigint, n bigint").where("n > 0"), "member-links")

    links = between.where("linked = 'all'").select("a", "b").unionByName(counted.select("a", "b"))
    groups = connected_components(links)
    placed = members.join(groups, F.col("ball") == F.col("id"), "left").select(
        "vec_id", "ball", F.coalesce("component_id", "ball").alias("group"))
    named = placed.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    found = (placed.join(named, "group").join(shape.select("ball", "size"), "ball").join(sure, "ball", "left")
             .join(counted.groupBy("vec_id").agg(F.sum("n").alias("open")), "vec_id", "left")
             .select(F.col("vec_id").alias("id"), "component_id",
                     (F.col("size") - 1 + F.coalesce("sure", F.lit(0)) + F.coalesce("open", F.lit(0))).alias("n_links")))
    component = F.coalesce("component_id", "vec_id")
    return given.select("vec_id").join(found, F.col("vec_id") == F.col("id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def linked_vectors_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return linked_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
