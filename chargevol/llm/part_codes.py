"""Compressing vectors to short codes: each part of a vector becomes the number of a codebook entry.

The codebooks are refined by exact k-means rounds over whole numbers.  Comparing every part
with every entry again in each round is avoided with metric trees:

1. Every task builds a tree over the parts of some thousand vectors, once.  It starts in the
   middle: far-apart *anchors* take over the points that are nearer to them, which gives about
   as many balls as each holds points.  Balls are then merged in pairs up to a root, and each is
   cut into smaller ones in the same way.  A ball keeps the sum and the number of its points.
2. In a round, each tree is walked from its root with the list of entries that can still be the
   nearest to some point of the ball.  The list is handed down and shrinks on the way.  Once one
   entry is left, the ball is its own as a whole, and its kept sum and number are all that is
   needed.  Only points of the last balls that several entries share are looked at one by one.
3. Spark adds up what the trees report for each entry, so only the codebooks themselves pass
   through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargevol.llm import vectors as V
from chargevol.llm.exact_search import whole_numbers
from chargevol.llm.tables import stage, table

PARTS, ENTRIES, ROUNDS = 16, 64, 2

# Vectors in one set of trees, and points whose distances are computed at once.
TREE_VECTORS = 8192
POINTS_AT_ONCE = 4096


def _lengths(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows * rows).sum(axis=-1))


def anchored(points: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Cuts each group of points into about as many balls as each will hold points.

    ``group`` is sorted.  Returns the ball of each point, numbered by group.  In every step
    each group's point that is farthest from its anchor becomes a new anchor.  It can only take
    over points that are more than half as far from their anchor as the two anchors are apart.
    """
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, len(group)])
    wanted = np.ceil(np.sqrt(sizes)).astype(int)
    number = np.repeat(np.arange(len(starts)), sizes)
    anchors, home = points[starts], np.arange(len(starts))
    ball = number.copy()
    away = _lengths(points - anchors[ball])
    for step in range(1, wanted.max(initial=1)):
        farthest = np.maximum.reduceat(away, starts)
        grows = (wanted > step) & (farthest > 0)
        if not grows.any():
            break
        at = np.flatnonzero((away == farthest[number]) & grows[number])
        at = at[np.unique(number[at], return_index=True)[1]]
        newest = np.zeros(len(starts), int)
        newest[number[at]] = np.arange(len(at))
        new = points[at]
        apart = np.where(grows[home], _lengths(anchors - new[newest[home]]), np.inf)
        maybe = np.flatnonzero(2 * away > apart[ball])
        taker = newest[number[maybe]]
        nearer = _lengths(points[maybe] - new[taker])
        won = nearer < away[maybe]
        ball[maybe[won]], away[maybe[won]] = len(anchors) + taker[won], nearer[won]
        anchors, home = np.concatenate([anchors, new]), np.r_[home, number[at]]
    order = np.lexsort((np.arange(len(home)), home))
    rank = np.empty(len(home), int)
    rank[order] = np.arange(len(home))
    return np.unique(rank[ball], return_inverse=True)[1]


def merged(centre: np.ndarray, radius: np.ndarray, weight: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of balls to merge, in order, until one is left; each new ball takes the next number.

    The pair that fits into the smallest ball goes first.
    """
    count, size = len(centre), 2 * len(centre) - 1
    places, radii, weights = np.zeros((size, centre.shape[1])), np.zeros(size), np.zeros(size)
    places[:count], radii[:count], weights[:count] = centre, radius, weight
    single = np.arange(size) < count
    span = np.full((size, size), np.inf)
    span[:count, :count] = _lengths(centre[:, None] - centre) + radius[:, None] + radius
    np.fill_diagonal(span, np.inf)
    pairs = []
    for new in range(count, size):
        a, b = divmod(int(span.argmin()), size)
        pairs.append((a, b))
        single[[a, b]], span[[a, b]], span[:, [a, b]] = False, np.inf, np.inf
        weights[new] = weights[a] + weights[b]
        places[new] = (places[a] * weights[a] + places[b] * weights[b]) / weights[new]
        radii[new] = max(_lengths(places[new] - places[i]) + radii[i] for i in (a, b))
        others = np.flatnonzero(single)
        span[new, others] = span[others, new] = _lengths(places[others] - places[new]) + radii[others] + radii[new]
        single[new] = True
    return pairs


@dataclass
class Trees:
    """Metric trees over the points of all parts, in arrays.

    ``points`` are ordered by last ball, ``owner`` is the vector each belongs to.  Per ball: its
    ``part``, ``centre``, ``radius``, ``number`` and ``total`` of points, ``first`` point (-1 unless it
    is a last ball), and where its children start in ``children``.
    """

    points: np.ndarray
    owner: np.ndarray
    part: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    number: np.ndarray
    total: np.ndarray
    first: np.ndarray
    child: np.ndarray
    children: np.ndarray

    SCHEMA = """points array<long>, owner array<int>, part array<int>, centre array<double>, radius array<double>,
        number array<long>, total array<long>, first array<int>, child array<int>, children array<int>"""

    def row(self) -> dict[str, np.ndarray]:
        return {name: value.reshape(-1) for name, value in vars(self).items()}

    @classmethod
    def of_row(cls, row) -> Trees:
        trees = cls(**{name: np.asarray(getattr(row, name)) for name in cls.__dataclass_fields__})
        width = len(trees.points) // len(trees.owner)
        for name in ("points", "centre", "total"):
            setattr(trees, name, getattr(trees, name).reshape(-1, width))
        return trees


def grown(parts: np.ndarray) -> Trees:
    """Trees over ``parts``, whole numbers by part, vector and component."""
    count, vectors, width = parts.shape
    points = parts.reshape(-1, width)
    part = np.repeat(np.arange(count), vectors)
    middle = anchored(points.astype("float64"), part)
    order = np.argsort(middle, kind="stable")
    last = anchored(points[order].astype("float64"), middle[order])
    by_ball = np.argsort(last, kind="stable")
    order, last = order[by_ball], last[by_ball]
    points, middle = points[order], middle[order]

    def balls(of: np.ndarray) -> tuple[np.ndarray, ...]:
        first = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
        number, total = np.diff(np.r_[first, len(of)]), np.add.reduceat(points, first)
        centre = total / number[:, None]
        radius = np.maximum.reduceat(_lengths(points - np.repeat(centre, number, axis=0)), first)
        return first, number, total, centre, radius

    low, high = balls(last), balls(middle)
    # Numbers: first the last balls, then those from the middle, then merged ones.
    tables = [[*x] for x in zip(low, high)]
    below = np.searchsorted(low[0], np.r_[high[0], len(points)])
    children = [list(range(a, b)) for a, b in zip(below[:-1], below[1:])]
    own_part = [part[order][low[0]], part[order][high[0]]]
    next_ball = len(low[0]) + len(high[0])
    for p in range(count):
        inside = np.flatnonzero(own_part[1] == p)
        numbers = (inside + len(low[0])).tolist()
        _, number, total, centre, radius = (x[inside] for x in high)
        number, total, centre, radius = list(number), list(total), list(centre), list(radius)
        for a, b in merged(high[3][inside], high[4][inside], high[1][inside]):
            number.append(number[a] + number[b])
            total.append(total[a] + total[b])
            centre.append(total[-1] / number[-1])
            radius.append(max(_lengths(centre[-1] - centre[i]) + radius[i] for i in (a, b)))
            children.append([numbers[a], numbers[b]])
            numbers.append(next_ball)
            next_ball += 1
        new = len(number) - len(inside)
        if new:
            for table_, values in zip(tables[1:], (number, total, centre, radius)):
                table_.append(np.array(values[-new:]))
            own_part.append(np.full(new, p))
    number, total, centre, radius = (np.concatenate(t) for t in tables[1:])
    lengths = [0] * len(low[0]) + [len(c) for c in children]
    return Trees(
        points=points, owner=order % vectors, part=np.concatenate(own_part), centre=centre, radius=radius, number=number,
        total=total, first=np.r_[low[0], np.full(len(number) - len(low[0]), -1)], child=np.r_[0, np.cumsum(lengths)],
        children=np.array([x for c in children for x in c]),
    )


def _members(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def walked(trees: Trees, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Finds each point's nearest entry of ``books`` (by part, entry and component).

    Returns the balls that one entry owns as a whole and that entry, then the other points and
    theirs.  Distances to points are compared in whole numbers, ties going to the first entry.
    """
    count, entries, _ = books.shape
    real = books.astype("float64")
    # Of equal entries only the first can own anything.
    distinct = np.zeros((count, entries), bool)
    for own, book in zip(distinct, books):
        own[np.unique(book, axis=0, return_index=True)[1]] = True
    roots = np.setdiff1d(np.arange(len(trees.number)), trees.children)
    balls, possible = roots, distinct[trees.part[roots]]
    owned, owners, points, nearest = [], [], [], []
    while len(balls):
        book, centre = real[trees.part[balls]], trees.centre[balls]
        square = ((book - centre[:, None]) ** 2).sum(axis=2)
        square[~possible] = np.inf
        best = square.argmin(axis=1)
        rows = np.arange(len(balls))
        apart = _lengths(book - book[rows, best][:, None])
        # An entry stays unless the best one is nearer even to the ball's point that is nearest to the entry.
        slack = 1e-9 * (1 + square[rows, best] + (centre * centre).sum(axis=1))[:, None]
        possible &= square - square[rows, best][:, None] <= 2 * trees.radius[balls][:, None] * apart + slack
        whole = possible.sum(axis=1) == 1
        owned.append(balls[whole])
        owners.append(best[whole])
        last = ~whole & (trees.first[balls] >= 0)
        inside = _members(trees.first[balls[last]], trees.number[balls[last]])
        allowed = np.repeat(np.flatnonzero(last), trees.number[balls[last]])
        for start in range(0, len(inside), POINTS_AT_ONCE):
            some, ball = inside[start:start + POINTS_AT_ONCE], allowed[start:start + POINTS_AT_ONCE]
            exact = ((books[trees.part[balls[ball]]] - trees.points[some][:, None]) ** 2).sum(axis=2)
            exact[~possible[ball]] = np.iinfo("int64").max
            points.append(some)
            nearest.append(exact.argmin(axis=1))
        inner = np.flatnonzero(~whole & ~last)
        lengths = trees.child[balls[inner] + 1] - trees.child[balls[inner]]
        below = trees.children[_members(trees.child[balls[inner]], lengths)]
        balls, possible = below, possible[np.repeat(inner, lengths)]
    none = [np.zeros(0, int)]
    return tuple(np.concatenate(x or none) for x in (owned, owners, points, nearest))


def tree_table(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """``vectors`` (``vec_id, embedding`` of whole numbers) as rows of trees over some thousand vectors each."""

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            held.append(frame)
            while sum(map(len, held)) >= TREE_VECTORS:
                rows = pd.concat(held)
                yield planted(rows.iloc[:TREE_VECTORS])
                held = [rows.iloc[TREE_VECTORS:]]
        if sum(map(len, held)):
            yield planted(pd.concat(held))

    def planted(rows: pd.DataFrame) -> pd.DataFrame:
        whole = V.matrix(rows["embedding"], "int64").reshape(len(rows), parts, -1)
        trees = grown(np.ascontiguousarray(whole.transpose(1, 0, 2)))
        return pd.DataFrame([{"vec_id": rows["vec_id"].to_numpy()} | trees.row()])

    return vectors.mapInPandas(build, f"vec_id array<long>, {Trees.SCHEMA}")


def _shares(books: np.ndarray):
    """For each part and entry: the number of points it is nearest to, and their sum."""
    count, entries, width = books.shape

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, total = np.zeros(count * entries, "int64"), np.zeros((count * entries, width), "int64")
        for frame in frames:
            for row in frame.itertuples():
                trees = Trees.of_row(row)
                balls, owners, points, nearest = walked(trees, books)
                owners = trees.part[balls] * entries + owners
                nearest = points // len(row.vec_id) * entries + nearest
                np.add.at(number, owners, trees.number[balls])
                np.add.at(total, owners, trees.total[balls])
                np.add.at(number, nearest, 1)
                np.add.at(total, nearest, trees.points[points])
        used = np.flatnonzero(number)
        if len(used):
            yield pd.DataFrame({"entry": used, "number": number[used], "total": list(total[used])})

    return run


def refined(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry moved to the mean of its points, rounded down; unused entries stay."""
    width = books.shape[2]
    found = trees.mapInPandas(_shares(books), "entry int, number long, total array<long>").groupBy("entry").agg(
        F.sum("number").alias("number"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(width)]).alias("total")
    )
    moved = books.reshape(-1, width).copy()
    for entry, number, total in found.collect():
        moved[entry] = [x // number for x in total]
    return moved.reshape(books.shape)


def coded(trees: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``code`` (one byte for each part) and ``error``, the squared distances to the entries together."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                own, vectors = Trees.of_row(row), len(row.vec_id)
                balls, owners, points, nearest = walked(own, books)
                entry = np.zeros(len(own.points), int)
                entry[points] = nearest
                while len(balls):
                    last = own.first[balls] >= 0
                    number = own.number[balls[last]]
                    entry[_members(own.first[balls[last]], number)] = np.repeat(owners[last], number)
                    balls, owners = balls[~last], owners[~last]
                    lengths = own.child[balls + 1] - own.child[balls]
                    balls, owners = own.children[_members(own.child[balls], lengths)], np.repeat(owners, lengths)
                part = np.arange(len(entry)) // vectors
                code, error = np.zeros((vectors, len(books)), "uint8"), np.zeros(vectors, "int64")
                code[own.owner, part] = entry
                np.add.at(error, own.owner, ((own.points - books[part, entry]) ** 2).sum(axis=1))
                yield pd.DataFrame({"vec_id": row.vec_id, "code": [c.tobytes() for c in code], "error": error})

    return trees.mapInPandas(run, "vec_id long, code binary, error long")


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors (see :func:`coded`), and the codebooks by part, entry and component.

    ``vectors`` has ``vec_id`` and ``embedding`` of whole numbers whose squares fit 64 bits, all
    of one length that ``parts`` divides.  The first codebooks are the parts of the vectors with
    the smallest ids; with fewer vectors than ``entries`` (256 at most), they are that much
    shorter.  Repeated rows are coded each.  Without vectors, both results are empty.
    """
    first = vectors.orderBy("vec_id", "embedding").limit(entries).toPandas()["embedding"]
    if first.empty:
        return vectors.select("vec_id", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), int)
    if len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} components can't be cut into {parts} equal parts")
    books = np.ascontiguousarray(V.matrix(first, "int64").reshape(len(first), parts, -1).transpose(1, 0, 2))
    trees = stage(tree_table(vectors, parts), "part-trees")
    for _ in range(rounds):
        books = refined(trees, books)
    return coded(trees, books), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings in steps of 1/256 per component, with the error of each, and of each label together."""
    given = table(spark, folder, "embeddings")
    codes, books = compress(whole_numbers(V.usable(given)))
    rows = stage(codes.join(given.select("vec_id", "label"), "vec_id"), "part-codes")
    by_label = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
