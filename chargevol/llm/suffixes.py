"""Removing long byte strings that occur more than once in a corpus.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts anywhere else.
Suffix arrays find such strings, in shards small enough for one task:

1. Every string of ``LENGTH`` bytes belongs to one *anchor*: the least hash among the
   short strings in it.  Equal strings have equal anchors.  Neighbouring starts with the
   same anchor form a *window* of the text.
2. A filter of the anchors that occur at least twice turns away windows that can't
   repeat.  The others are reduced to distinct windows with their counts, so that text
   shared by very many documents is looked at once.
3. Windows meet in shards by their anchors.  Each shard sorts its suffixes by
   Larsson-Sadakane refinement and finds common prefixes with Kasai's method.  A shard that
   is too large is dealt into parts, each with its own suffix array; the strings of one part
   are looked up in the other's by binary search.
4. Covered stretches go back to the documents the windows came from.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargevol.llm.shingles import mixed, numbered
from chargevol.llm.tables import row_key, stage, table, texts

LENGTH = 200

# Bytes of the short strings that anchors are chosen from.
ANCHOR = 48

# Bytes looked at together, so few that they stay in the processor's cache. Short texts are
# laid end to end; longer ones are read in overlapping pieces.
PIECE = 1 << 15

# Most bytes in one suffix array: three numbers up to here share 64 bits.
SHARD_BITS = 21
SHARD_BYTES = 1 << (SHARD_BITS - 2)

# The anchor filter: about 16 bits for each repeated anchor, between these powers of two.
FILTER_BITS = (20, 30)
FILTER_SLICE = 1 << 20

LOOKUP_PARTS = 16

# Most shards whose numbers of parts are shipped to every executor.
SHARDS_SHIPPED = 1_000_000


# --- windows --------------------------------------------------------------------------


def _string_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each place on."""
    byte, factor = numbered(256, 9000), numbered(1, 9500)[0]
    powers = np.full(64, factor, "uint64").cumprod()
    whole, size = byte[data], 1
    while size <= 16:
        short = whole
        whole = whole[:-size] * powers[size - 1]
        whole += short[size:]
        size *= 2
    # 48 = 32 + 16
    count = len(data) - ANCHOR + 1
    whole = whole[:count] * powers[15]
    whole += short[32:32 + count]
    return mixed(whole)


def windows(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, part, first start in that part and number of starts of each window.

    A window's bytes are those of all strings of ``LENGTH`` bytes from these starts.  Each
    part has at least ``LENGTH`` bytes, and no window runs from one into the next.
    """
    data = np.frombuffer(b"".join(parts), "uint8")
    ends = np.cumsum([len(part) for part in parts])
    begins = np.r_[0, ends[:-1]]
    starts = len(data) - LENGTH + 1
    hashes = _string_hashes(data)
    # The least hash, and the leftmost place among equal ones, of all short strings in a long one.
    bits = np.uint64(24)
    least = hashes >> bits << bits | np.arange(len(hashes), dtype="uint64")
    reach, wanted = 1, LENGTH - ANCHOR + 1
    while reach * 2 <= wanted:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:starts], least[wanted - reach:][:starts])
    new = np.r_[True, least[1:] != least[:-1]]
    # Strings that run into the next part stand by themselves and are left out.
    new[begins] = new[ends[:-1] - LENGTH + 1] = True
    first = np.flatnonzero(new)
    count = np.diff(np.r_[first, starts])
    part = np.searchsorted(begins, first, "right") - 1
    whole = first <= ends[part] - LENGTH
    first, count, part = first[whole], count[whole], part[whole]
    place = (least[first] & np.uint64((1 << 24) - 1)).astype("int64")
    # Anchors are small hashes; mixing them again spreads them evenly over filter and shards.
    return mixed(hashes[place]), part, first - begins[part], count


def _pieces(texts_: pd.Series) -> Iterator[list[tuple[int, int, bytes]]]:
    """Lists of about ``PIECE`` bytes: a text's number, a place in it and the bytes from there.

    Pieces of one text overlap so that no long string is cut.  Texts too short for one are left out.
    """
    held, size = [], 0
    for number, text in enumerate(texts_):
        data = text.encode("utf-8", "replace")
        for start in range(0, len(data) - LENGTH + 1, PIECE):
            held.append((number, start, data[start:start + PIECE + LENGTH - 1]))
            size += len(held[-1][2])
            if size >= PIECE:
                yield held
                held, size = [], 0
    if held:
        yield held


# --- the filter of repeated anchors ---------------------------------------------------


def _repeated_anchors(docs: DataFrame) -> DataFrame:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [windows([data for _, _, data in some])[0] for some in _pieces(frame["text"])]
            anchors, count = np.unique(np.concatenate(found or [np.zeros(0, "uint64")]), return_counts=True)
            yield pd.DataFrame({"anchor": anchors.view("int64"), "n": count})

    each = docs.select("text").mapInPandas(run, "anchor long, n long")
    return each.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor")


def _filter_bits(anchors: DataFrame) -> tuple[int, dict[int, bytes]]:
    """A bit map with a bit set for each anchor, in slices.  Its size is bounded by ``FILTER_BITS``."""
    least, most = FILTER_BITS
    power = min(most, max(least, (16 * anchors.count()).bit_length()))
    place = F.shiftrightunsigned("anchor", 64 - power)

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(FILTER_SLICE, bool)
        bits[rows["place"].to_numpy() % FILTER_SLICE] = True
        return pd.DataFrame({"slice": [rows["slice"].iloc[0]], "bits": [np.packbits(bits).tobytes()]})

    placed = anchors.select(place.alias("place")).withColumn("slice", F.floor(F.col("place") / FILTER_SLICE))
    return power, {r.slice: bytes(r.bits) for r in placed.groupBy("slice").applyInPandas(fill, "slice long, bits binary").collect()}


# --- suffix arrays --------------------------------------------------------------------


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in order, by Larsson-Sadakane refinement.

    Suffixes are first sorted by five bytes.  Then only groups that are still equal are
    sorted, by the rank of the suffix as far on as is already sorted, which doubles each time.
    A suffix's rank, the next one's and its start share one 64-bit number.
    """
    count, bits = len(data), np.uint64(SHARD_BITS)
    mask = np.uint64((1 << SHARD_BITS) - 1)
    padded = np.r_[data.astype("uint64") + np.uint64(1), np.zeros(4, "uint64")]
    keys = np.zeros(count, "uint64")
    for i in range(4):
        keys = keys * np.uint64(257) + padded[i:i + count]
    keys = keys << bits | np.arange(count, dtype="uint64")
    keys.sort()
    order = (keys & mask).astype("int64")
    first = np.r_[True, (keys[1:] >> bits) != (keys[:-1] >> bits)] if count else np.zeros(0, bool)
    rank = np.zeros(count + 1, "uint64")
    slots, sorted_to = np.arange(count), 4
    while True:
        heads = slots[np.maximum.accumulate(np.where(first, np.arange(len(slots)), 0))]
        # Rank 0 is the end of the data, before everything else.
        rank[order[slots]] = (heads + 1).astype("uint64")
        alone = first & np.r_[first[1:], True]
        slots = slots[~alone]
        if not len(slots):
            return order
        starts = order[slots]
        after = rank[np.minimum(starts + sorted_to, count)]
        keys = rank[starts] << (bits + bits) | after << bits | starts.astype("uint64")
        keys.sort()
        order[slots] = (keys & mask).astype("int64")
        first = np.r_[True, (keys[1:] >> bits) != (keys[:-1] >> bits)]
        sorted_to *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int = LENGTH, lanes: int = 8192) -> np.ndarray:
    """How many bytes, up to ``most``, each suffix shares with the one before it in order.

    Kasai's method: from one place of the text to the next, the shared length falls by one at
    most.  Many stretches of the text are followed at the same time.
    """
    count = len(data)
    shared = np.zeros(count, "int64")
    if count < 2:
        return shared
    before = np.full(count, -1)
    before[order[1:]] = order[:-1]
    # The eight bytes from each place on as one number, so that a comparison moves on by eight.
    padded = np.r_[data, np.zeros(most + 16, "uint8")]
    eight = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)).view("<u8").ravel()
    stretch = -(-count // lanes)
    at = np.arange(0, count, stretch)
    length = np.zeros(len(at), "int64")
    for _ in range(stretch):
        at, length = at[at < count], length[at < count]
        other = before[at]
        length = np.where(other < 0, 0, np.maximum(length - 1, 0))
        going = np.flatnonzero(other >= 0)
        while len(going):
            differs = eight[at[going] + length[going]] ^ eight[other[going] + length[going]]
            # The zero bits below the lowest set one are the equal bytes; no set bit makes it all eight.
            equal = np.bitwise_count((differs & (~differs + np.uint64(1))) - np.uint64(1)) >> 3
            length[going] += equal
            going = going[(equal == 8) & (length[going] < most)]
        length = np.minimum(length, np.minimum(most, count - np.maximum(at, other)))
        shared[at] = length
        at = at + 1
    return shared[order]


def look_up(data: np.ndarray, order: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Whether each row of ``wanted``, a string of ``LENGTH`` bytes, occurs in ``data``: binary search."""
    padded = np.r_[data, np.zeros(LENGTH, "uint8")]
    strings = np.lib.stride_tricks.sliding_window_view(padded, LENGTH)
    low, high = np.zeros(len(wanted), "int64"), np.full(len(wanted), len(order))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        held, asked = strings[order[middle]], wanted[open_]
        differs = held != asked
        place = differs.argmax(axis=1)
        rows = np.arange(len(open_))
        less = differs[rows, place] & (held[rows, place] < asked[rows, place])
        low[open_] = np.where(less, middle + 1, low[open_])
        high[open_] = np.where(less, high[open_], middle)
    found = low < len(order)
    found[found] = (strings[order[low[found]]] == wanted[found]).all(axis=1)
    return found


class Shard:
    """Windows laid end to end, with their suffix array."""

    def __init__(self, rows: pd.DataFrame):
        sizes = rows["starts"].to_numpy("int64")
        self.data = np.frombuffer(b"".join(rows["bytes"]), "uint8")
        ends = np.cumsum(sizes + LENGTH - 1)
        self.window = np.repeat(np.arange(len(rows)), sizes)
        self.offset = np.arange(len(self.window)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.at = self.offset + np.repeat(ends - sizes - LENGTH + 1, sizes)
        self.order = suffix_array(self.data)

    def repeated(self) -> np.ndarray:
        """Which of the windows' starts have an equal string elsewhere in this shard."""
        group = np.zeros(len(self.data), "int64")
        group[self.order] = np.cumsum(common_prefixes(self.data, self.order) < LENGTH)
        own = group[self.at]
        return np.bincount(own, minlength=1)[own] > 1

    def found_in(self, other: Shard) -> np.ndarray:
        strings = np.lib.stride_tricks.sliding_window_view(self.data, LENGTH)
        parts = [look_up(other.data, other.order, strings[self.at[i:i + 50_000]]) for i in range(0, len(self.at), 50_000)]
        return np.concatenate(parts) if parts else np.zeros(0, bool)


def _stretches(rows: pd.DataFrame, shard: Shard, marked: np.ndarray) -> pd.DataFrame:
    """The runs of marked starts of each window."""
    window, offset = shard.window[marked], shard.offset[marked]
    new = np.r_[True, (np.diff(window) != 0) | (np.diff(offset) != 1)] if len(window) else np.zeros(0, bool)
    last = np.r_[new[1:], True] if len(window) else new
    ids = rows["digest"].to_numpy()[window[new]]
    return pd.DataFrame({"digest": ids, "low": offset[new], "high": offset[last]})


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeated strings in one part of a shard, or between two."""
    rows = rows.sort_values("digest", ignore_index=True)
    parts = [own.reset_index(drop=True) for _, own in rows.groupby("part")]
    if rows["one"].iloc[0] == rows["two"].iloc[0]:
        shard = Shard(parts[0])
        return _stretches(parts[0], shard, shard.repeated() | (parts[0]["n"].to_numpy() > 1)[shard.window])
    if len(parts) < 2:
        return pd.DataFrame({"digest": [], "low": [], "high": []})
    left, right = Shard(parts[0]), Shard(parts[1])
    return pd.concat([_stretches(parts[0], left, left.found_in(right)), _stretches(parts[1], right, right.found_in(left))])


# --- the operator ---------------------------------------------------------------------


def _window_rows(keys: pd.Series, places: list[tuple], held: dict[bytes, tuple], count: Counter) -> pd.DataFrame:
    """What a task reports of a batch of texts.

    A window found once has one row with its place and bytes.  One found several times is
    repeated for certain: its bytes go on once, with their count and no place, and the text it
    covers is told as stretches.
    """
    rows = [(None, None, None, d, held[d][0], held[d][1], n, held[d][2]) for d, n in count.items() if n > 1]
    stretches: list[list[int]] = []
    for number, at, starts, digest in places:
        if count[digest] == 1:
            rows.append((keys.iloc[number], at, None, digest, held[digest][0], starts, 1, held[digest][2]))
        elif stretches and stretches[-1][0] == number and at <= stretches[-1][2]:
            stretches[-1][2] = at + starts + LENGTH - 1
        else:
            stretches.append([number, at, at + starts + LENGTH - 1])
    rows += [(keys.iloc[number], at, end, None, None, None, None, None) for number, at, end in stretches]
    columns = ["row_key", "at", "end", "digest", "anchor", "starts", "n", "bytes"]
    integers = {c: "Int64" for c in ("at", "end", "anchor", "starts", "n")}
    return pd.DataFrame(rows, columns=columns, dtype=object).astype(integers)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """``row_key`` and ``stretches`` (``start, end``, in bytes) that hold a string found elsewhere."""
    power, slices = _filter_bits(stage(_repeated_anchors(docs), "repeated-anchors"))
    filter_ = docs.sparkSession.sparkContext.broadcast(slices)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.zeros((1 << power) // 8, "uint8")
        for number, data in filter_.value.items():
            bits[number * FILTER_SLICE // 8:][: len(data)] = np.frombuffer(data, "uint8")
        for frame in frames:
            places, held_once, count = [], {}, Counter()
            for some in _pieces(frame["text"]):
                anchors, *found = windows([data for _, _, data in some])
                place = (anchors >> np.uint64(64 - power)).astype("int64")
                may = np.flatnonzero(bits[place >> 3] >> (7 - (place & 7)).astype("uint8") & 1)
                for anchor, part, a, n in zip(anchors[may].view("int64").tolist(), *(f[may].tolist() for f in found)):
                    number, start, data = some[part]
                    own = data[a:a + n + LENGTH - 1]
                    digest = hashlib.blake2b(own, digest_size=16).digest()
                    count[digest] += 1
                    held_once.setdefault(digest, (anchor, n, own))
                    places.append((number, start + a, n, digest))
            yield _window_rows(frame["row_key"], places, held_once, count)

    schema = "row_key string, at long, end long, digest binary, anchor long, starts long, n long, bytes binary"
    found = stage(docs.select(row_key().alias("row_key"), "text").mapInPandas(cut, schema), "windows")
    held = found.where("bytes IS NOT NULL")

    size = held.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    shards = -(-size // (SHARD_BYTES // 2)) or 1
    shard = F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")
    distinct = held.groupBy("digest").agg(
        F.sum("n").alias("n"), F.first("anchor").alias("anchor"), F.first("starts").alias("starts"), F.first("bytes").alias("bytes")
    )
    parts = held.groupBy(shard).agg(F.ceil(F.sum(F.octet_length("bytes")) / SHARD_BYTES).cast("int").alias("parts"))
    dealt = distinct.select("*", shard).join(F.broadcast(parts) if shards <= SHARDS_SHIPPED else parts, "shard")
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("digest"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "shard", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"), "part", "digest", "starts", "n", "bytes"
    )
    covered = dealt.groupBy("shard", "one", "two").applyInPandas(_compare, "digest binary, low long, high long")
    covered = stage(covered, "covered-windows")
    # One window may be in most documents: its places are dealt over several parts.
    covered = covered.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_PARTS - 1))))
    single = found.where("row_key IS NOT NULL AND digest IS NOT NULL")
    places = single.select("row_key", "at", "digest", F.pmod(F.xxhash64("row_key"), F.lit(LOOKUP_PARTS)).cast("int").alias("deal"))
    stretch = F.struct((F.col("at") + F.col("low")).alias("start"), (F.col("at") + F.col("high") + LENGTH).alias("end"))
    known = found.where("end IS NOT NULL").select("row_key", F.struct(F.col("at").alias("start"), "end").alias("stretch"))
    found = places.join(covered, ["digest", "deal"]).select("row_key", stretch.alias("stretch")).unionByName(known)
    return stage(found.groupBy("row_key").agg(F.collect_list("stretch").alias("stretches")), "repeated-stretches")


def _kept_ranges(stretches, size: int) -> tuple[list[tuple[int, int]], int]:
    """The ranges outside all stretches, and how many removed runs lie between them."""
    kept, at, runs = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in stretches):
        if start > at or runs == 0:
            kept.append((at, start))
            runs += 1
        at = max(at, end)
    return [*kept, (at, size)], runs


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` of every document.

    Texts are UTF-8 bytes, a missing one is empty.  All copies of a repeated string go, and
    rows that share a ``doc_id`` are documents of their own.  Cuts may fall inside a character,
    so what is kept is returned as bytes.
    """
    docs = texts(docs)

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text, stretches in zip(frame["doc_id"], frame["text"], frame["stretches"]):
                data, runs = text.encode("utf-8", "replace"), 0
                kept = data
                if stretches is not None:
                    ranges, runs = _kept_ranges(stretches, len(data))
                    kept = b"".join(data[a:b] for a, b in ranges)
                rows.append((doc_id, kept, len(data), len(data) - len(kept), runs))
            yield pd.DataFrame(rows, columns=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    # The stretches grow with the corpus, so they are never shipped whole to each task.
    joined = docs.withColumn("row_key", row_key()).join(repeated_stretches(docs).hint("merge"), "row_key", "left")
    schema = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    return joined.select("doc_id", "text", "stretches").mapInPandas(remove, schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats, and a digest of the rest."""
    rest = remove_repeats(table(spark, folder, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
