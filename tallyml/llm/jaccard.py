"""Grouping documents whose sets of word shingles overlap by a given share.

This is a size-aware join with a light and a heavy side.  Two sets that are similar enough must
have at least ``c`` elements in common, where ``c`` follows from their sizes.

* Light side: small sets list all their subsets of size ``c``; similar sets share one.
* Heavy side: the elements of larger sets are dealt to blocks by hash, one more than the two
  sets can have differences, so that at least one block is equal in both.  Each block is a key
  of an inverted list, and the lists are scanned for partners.

A text has about half as many keys as words, and most keys are its own.  So keys travel packed, a few
bytes each, and only those that several sets share become rows.

The boundary is the largest size for which listing subsets costs no more than a few times as
many keys as blocks.  Members of a list are compared by parity sketches, whose differing bits
never exceed the sets' differences, so no similar pair is lost.  What is left forms small
candidate groups; only there the full sets are read and every link is checked exactly.  Groups of
any size are split into bounded blocks; only links that join groups leave a task, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyml.llm.common import LOWER_ASCII, column, text_of, written
from tallyml.llm.components import connected_components
from tallyml.operators.joins import likely_in

PROFILE_SCHEMA = "id long, n long, digest binary, keys binary, sketch binary"
KEY_BYTES = 6         # equal short keys of different blocks only cost a comparison
KEY_MASK = np.uint64((1 << 8 * KEY_BYTES) - 1)
BUCKET_ELEMENTS = 1_000_000
SUBSET_COST = 4       # subsets need no further comparison, so they may be this much more
BAND_GROWTH = 1.3
LIST_LIMIT = 2000     # longer inverted lists are linked without comparing their members
BLOCK_ELEMENTS = 2_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)
MIX2 = np.uint64(0xC2B2AE3D27D4EB4F)


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """The sorted set of 64-bit hashes of the text's windows of ``width`` words.

    A text with fewer words is one shingle; a text without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").translate(LOWER_ASCII).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    width = min(width, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for shift in range(width):
        mixed = (mixed ^ hashes[shift:shift + len(mixed)]) * MIX
        mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.r_[True, mixed[1:] != mixed[:-1]]]


class KeyScheme:
    """The keys that sets get so that every pair with similarity ``percent`` shares one."""

    def __init__(self, percent: int):
        self.percent = percent
        self.light = 0
        while self.subset_count(self.light + 1) <= SUBSET_COST * self.blocks(
                self.light + 1, self.largest(self.light + 1)):
            self.light += 1
        self.bands = [self.light + 1]

    def largest(self, size: int) -> int:
        """The largest set that can be similar to one of this size."""
        return size * 100 // self.percent

    def smallest(self, size: int) -> int:
        return -(-size * self.percent // 100)

    def differences(self, a: int, b: int) -> int:
        """How many elements may be in only one of two similar sets."""
        return (a + b) * (100 - self.percent) // (100 + self.percent)

    def blocks(self, a: int, b: int) -> int:
        return self.differences(a, b) + 1

    def common(self, a: int, b: int) -> int:
        return (a + b - self.differences(a, b) + 1) // 2

    def subset_sizes(self, size: int, light: int | None = None) -> set[int]:
        """Sizes of common subsets with partners where the smaller set is on the light side."""
        light = size if light is None else light
        return {self.common(size, other) for other in range(self.smallest(size), self.largest(size) + 1)
                if min(size, other) <= light}

    def subset_count(self, size: int) -> int:
        return sum(comb(size, c) for c in self.subset_sizes(size))

    def band(self, size: int) -> int:
        """Heavy sizes are grouped into bands, each with its own number of blocks."""
        while self.bands[-1] <= size:
            self.bands.append(max(self.bands[-1] + 1, int(self.bands[-1] * BAND_GROWTH)))
        return int(np.searchsorted(self.bands, size, side="right")) - 1

    def keys(self, elements: np.ndarray) -> np.ndarray:
        size, found = len(elements), []
        if self.smallest(size) <= self.light:
            scrambled = (elements * MIX) ^ (elements >> np.uint64(31))
            for c in self.subset_sizes(size, self.light):
                subsets = np.array(list(combinations(range(size), c)), dtype=np.int64)
                found.append((scrambled[subsets].sum(axis=1, dtype=np.uint64) + np.uint64(c)) * MIX2)
        if size > self.light:
            first = self.band(max(self.smallest(size), self.light + 1))
            for band in range(first, self.band(size) + 1):
                top = self.bands[band + 1] - 1
                count = self.blocks(top, self.largest(top))
                place = ((elements >> np.uint64(20)) % np.uint64(count)).astype(np.int64)
                order = np.argsort(place, kind="stable")
                starts = np.flatnonzero(np.r_[True, np.diff(place[order]) > 0])
                scrambled = (elements * MIX) ^ (elements >> np.uint64(31))
                sums = np.zeros(count, np.uint64)
                sums[place[order][starts]] = np.add.reduceat(scrambled[order], starts)
                tags = np.arange(count, dtype=np.uint64) * MIX + np.uint64(band * 7919 + 1)
                found.append((sums ^ tags) * MIX2)
        return np.concatenate(found) & KEY_MASK

    def sketch(self, elements: np.ndarray) -> bytes:
        """Parities of the elements per hash bit, about four bits per possible difference."""
        wanted = 4 * self.differences(len(elements), self.largest(len(elements)))
        bits = 1 << max(6, min(12, int(wanted).bit_length()))
        counts = np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
        return np.packbits((counts & 1).astype(bool), bitorder="little").tobytes()


def _packed(numbers: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of 64-bit numbers."""
    return np.ascontiguousarray(numbers, "<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpacked(data: bytes, width: int) -> np.ndarray:
    table = np.zeros((len(data) // width, 8), np.uint8)
    table[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return table.view("<u8").ravel()


def _deal_keys(buckets: int):
    """All keys of a batch of sets as one row per bucket.

    Ids are sent as steps from one to the next, with the first bytes of all steps before the second
    ones: most bytes are zero then, which compression removes.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("id")
            keys = _unpacked(b"".join(batch["keys"]), KEY_BYTES)
            ids = np.repeat(batch["id"].to_numpy(np.int64), [len(k) // KEY_BYTES for k in batch["keys"]])
            bucket = (keys % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            keys, ids, ends = keys[order], ids[order], np.cumsum(np.bincount(bucket, minlength=buckets))
            found = [(b, _packed(keys[start:end], KEY_BYTES),
                      np.diff(ids[start:end], prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes())
                     for b, (start, end) in enumerate(zip(np.r_[0, ends[:-1]], ends)) if end > start]
            yield pd.DataFrame(found, columns=["bucket", "keys", "steps"])
    return rows


def _shared_keys(bucket: pd.DataFrame) -> pd.DataFrame:
    """Members of every key of one bucket that occurs more than once."""
    keys = _unpacked(b"".join(bucket["keys"]), KEY_BYTES).view(np.int64)
    ids = np.concatenate([np.cumsum(np.ascontiguousarray(np.frombuffer(s, np.uint8).reshape(8, -1).T).view("<i8").ravel())
                          for s in bucket["steps"]])
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    lengths = np.diff(np.r_[starts, len(keys)])
    members = pd.DataFrame({"key": keys, "id": ids, "length": np.repeat(lengths, lengths),
                            "lowest": np.repeat(np.minimum.reduceat(ids, starts), lengths)})
    return members[members["length"] > 1]


def _profiles(percent: int, width: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scheme = KeyScheme(percent)
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["id"].tolist(), batch["text"]):
                elements = shingle_hashes(text, width)
                if len(elements):
                    digest = hashlib.blake2b(elements.tobytes(), digest_size=16).digest()
                    found.append((doc_id, len(elements), digest, _packed(scheme.keys(elements), KEY_BYTES),
                                  scheme.sketch(elements)))
                else:
                    found.append((doc_id, 0, None, None, None))
            yield pd.DataFrame(found, columns=["id", "n", "digest", "keys", "sketch"])
    return rows


def _fold(sketch: bytes, size: int) -> np.ndarray:
    """A sketch of fewer bits: its halves combined by parity until it is short enough."""
    words = np.frombuffer(sketch, "<u8")
    while len(words) > size:
        words = words[:len(words) // 2] ^ words[len(words) // 2:]
    return words


def _spanning_links(count: int, linked_from) -> list[tuple[int, int]]:
    """A forest that joins 0..count-1 like all links do; ``linked_from(i)`` lists i's partners above i."""
    parent = list(range(count))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    for i in range(count):
        for j in linked_from(i):
            a, b = root(i), root(j)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((i, j))
    return links


def _scan_lists(percent: int):
    """Compare the members of each inverted list by size and sketch."""
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def of_list(rows: list) -> list:
            _, ids, sizes, sketches = zip(*rows)
            words = min(map(len, sketches)) // 8
            folded = [_fold(s, words) for s in sketches]
            if len(ids) == 2:
                differing = int(np.bitwise_count(folded[0] ^ folded[1]).sum())
                return [ids] if differing <= sum(sizes) * (100 - percent) // (100 + percent) else []
            table, counts = np.stack(folded), np.array(sizes)

            def partners(i: int) -> list:
                differing = np.bitwise_count(table[i] ^ table[i + 1:]).sum(axis=1, dtype=np.int64)
                allowed = (counts[i] + counts[i + 1:]) * (100 - percent) // (100 + percent)
                return (np.flatnonzero(differing <= allowed) + i + 1).tolist()

            return [(ids[i], ids[j]) for i, j in _spanning_links(len(ids), partners)]

        current = []
        for batch in batches:
            found = []
            for row in zip(batch["key"].tolist(), batch["id"].tolist(), batch["n"].tolist(), batch["sketch"]):
                if current and row[0] != current[0][0]:
                    found += of_list(current) if len(current) > 1 else []
                    current = []
                current.append(row)
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
        if len(current) > 1:
            yield pd.DataFrame(of_list(current), columns=["a", "b"], dtype="int64")
    return links


def _check_group(percent: int):
    """Exact links inside one block of a candidate group, from inverted lists of all elements."""
    def links(block: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in block.groupby("grp"):
            ids, sets = group["id"].tolist(), [np.frombuffer(s, np.uint64) for s in group["elements"]]
            sizes = np.array([len(s) for s in sets])
            owner = np.repeat(np.arange(len(sets)), sizes)
            values = np.concatenate(sets)
            order = np.argsort(values, kind="stable")
            owner, new = owner[order], np.r_[True, np.diff(values[order]) > 0]
            starts = np.r_[np.flatnonzero(new), len(values)]
            place = np.empty(len(values), np.int64)
            place[order] = np.cumsum(new) - 1
            bounds = np.r_[0, np.cumsum(sizes)]

            def partners(i: int) -> list:
                lists = place[bounds[i]:bounds[i + 1]]
                common = np.zeros(len(sets), np.int64)
                long = lists[starts[lists + 1] - starts[lists] > 1]
                if len(long):
                    common = np.bincount(np.concatenate([owner[starts[x]:starts[x + 1]] for x in long]),
                                         minlength=len(sets))
                similar = 100 * common >= percent * (sizes[i] + sizes - common)
                return [j for j in np.flatnonzero(similar).tolist() if j > i]

            found += [(ids[i], ids[j]) for i, j in _spanning_links(len(ids), partners)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return links


def _elements(width: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(elements=[shingle_hashes(t, width).tobytes() for t in batch["text"]]) \
                .drop(columns="text")
    return rows


def _candidate_links(sets: DataFrame, elements: int, percent: int) -> DataFrame:
    """Links (a superset of a spanning forest) between sets that share a key."""
    buckets = max(256, elements // BUCKET_ELEMENTS)
    dealt = sets.select("id", "keys").mapInPandas(_deal_keys(buckets), "bucket int, keys binary, steps binary")
    shared = written(dealt.groupBy("bucket").applyInPandas(_shared_keys, "key long, id long, length long, lowest long"),
                     "postings")
    crowded = shared.where(F.col("length") > LIST_LIMIT).select(F.col("lowest").alias("a"),
                                                               F.col("id").alias("b"))
    listed = shared.where(F.col("length") <= LIST_LIMIT).select("key", "id") \
        .join(sets.select("id", "n", "sketch"), "id")
    scanned = listed.select("key", "id", "n", "sketch").repartition("key").sortWithinPartitions("key") \
        .mapInPandas(_scan_lists(percent), "a long, b long")
    return crowded.union(scanned)


def similar_groups(docs: DataFrame, id_col: str, text_col: str, width: int = 5,
                   percent: int = 80) -> DataFrame:
    """(``id``, ``n_shingles``, ``component_id``) for every document.

    Two documents are linked when 100 times their common shingles are at least ``percent``
    times all their shingles; ``component_id`` is the smallest id reachable by links.  Null and
    empty texts have no shingles and are linked with nothing.  Ids must not be null; rows that
    repeat an id are listed each.
    """
    rows = docs.select(column(id_col).cast("long").alias("id"), text_of(text_col).alias("text"))
    profiles = written(rows.mapInPandas(_profiles(percent, width), PROFILE_SCHEMA), "profiles")
    # equal sets are one node, so groups of copies never meet in one place
    nodes = written(profiles.where("n > 0").groupBy("digest").agg(F.min("id").alias("node")), "nodes")
    sets = profiles.join(nodes.withColumnRenamed("node", "id"), ["digest", "id"], "left_semi")
    elements = profiles.agg(F.sum("n")).first()[0] or 0
    groups = written(connected_components(_candidate_links(sets, elements, percent)), "candidates")
    linked = connected_components(_exact_links(rows, sets.select("id", "n"), groups, width, percent))

    merged = nodes.join(linked.withColumnRenamed("id", "node"), "node", "left") \
        .select("digest", F.coalesce("component", "node").alias("component"))
    return profiles.select("id", "n", "digest").join(merged, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"))


def _exact_links(rows: DataFrame, sizes: DataFrame, groups: DataFrame, width: int,
                 percent: int) -> DataFrame:
    """Read the texts of the candidate groups again and link their members exactly."""
    totals = groups.join(sizes, "id").groupBy("component").agg(F.sum("n").alias("elements"))
    elements = totals.agg(F.sum("elements")).first()[0] or 0
    bins = max(16, 8 * elements // BLOCK_ELEMENTS)
    parts = totals.select("component", F.ceil(2 * F.col("elements") / BLOCK_ELEMENTS).cast("int").alias("parts"))
    # small groups share blocks; a large one is cut into parts, and each two parts form a block
    spread = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    cells = F.when(F.col("parts") <= 1, F.array(F.struct(F.lit(0).alias("x"), F.lit(0).alias("y")))) \
        .otherwise(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
            F.least(F.col("own"), other).alias("x"), F.greatest(F.col("own"), other).alias("y"))))
    members = groups.join(parts, "component").withColumn("own", spread) \
        .select("id", F.col("component").alias("grp"), "parts", F.explode(cells).alias("cell"))
    likely = likely_in(rows, "id", groups.select("id"), "likely").where("likely").drop("likely")
    texts = likely.join(groups, "id", "left_semi") \
        .mapInPandas(_elements(width), "id long, elements binary").distinct()
    block = F.when(F.col("parts") <= 1, F.pmod(F.xxhash64("grp"), F.lit(bins))) \
        .otherwise(F.col("grp") + bins)
    return members.join(texts, "id").groupBy(block.alias("block"), F.col("cell.x"), F.col("cell.y")) \
        .applyInPandas(_check_group(percent), "a long, b long")
