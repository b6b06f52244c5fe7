"""Removing every long byte string that occurs more than once in a corpus.

A suffix array of all positions would be many times the corpus.  Only suffixes at anchors are
sorted: of all short grams in a window, the one with the smallest hash is its anchor.  Equal
windows have equal anchors, so a repeated string always shows as two anchors with the same
gram, which match for some bytes to the left and to the right.

1. Anchors are found in one pass.  Those whose gram is unique cannot belong to a repeat.
   Those whose whole surroundings occur twice are repeats to their full extent.
2. For the others, one suffix per distinct surroundings is sorted: tasks send front-coded sorted
   runs, and a loser tree merges them, comparing two suffixes only behind the prefix that they
   are known to share.  The merge yields the common prefixes of all suffixes of a gram, and thus
   how far each match reaches.
3. The matches of each document are joined, and the bytes that they cover are removed.

A gram with very many distinct surroundings is cut into parts that are merged two by two.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyml.llm.common import column, text_of, written

GRAM = 50
PIECE_BYTES = 1 << 20      # long texts are hashed piece by piece
RANGE_ENTRIES = 20_000     # suffixes merged at once
PART_ENTRIES = 4_000       # distinct surroundings of one gram merged at once
RUN_ENTRIES = 50_000
RUN_COLUMNS = ["common", "rest", "left", "id", "at", "part"]
KNOWN = -1                 # part of an anchor whose match is known to its full extent

_ODD = 0x9E3779B97F4A7C15
_tables = np.random.default_rng(7).integers(0, 1 << 63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(count, base, np.uint64)])


class RollingHash:
    """64-bit hashes of any substrings of a text, from running sums."""

    def __init__(self, which: int):
        base = (_ODD, 0xD6E8FEB86659FD93)[which]
        self.table, self.up = _tables[which], _powers(base, PIECE_BYTES + 8192)
        self.down = _powers(pow(base, -1, 1 << 64), PIECE_BYTES + 8192)

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.r_[np.uint64(0), np.cumsum(self.table[data] * self.up[:len(data)])]

    def between(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (sums[ends] - sums[starts]) * self.down[starts]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(_ODD)
        return mixed ^ (mixed >> np.uint64(29))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from minima that run to and from block borders."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def find_anchors(data: bytes, length: int, hashes: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions, gram hashes and hashes of the surroundings of all anchors of a text."""
    total, found = len(data), []
    reach = length - GRAM
    step = PIECE_BYTES - 2 * length
    for begin in range(0, max(1, total - length + 1), step):
        # windows that start in this piece, with the surroundings of their anchors
        low, high = max(0, begin - reach), min(total, begin + step + 2 * length)
        piece = np.frombuffer(data, np.uint8, high - low, low)
        sums = [h.sums(piece) for h in hashes]
        first = begin - low
        last = min(total - length, begin + step - 1) - low  # start of the last window
        grams = np.arange(first, last + reach + 1)
        values = hashes[0].between(sums[0], grams, grams + GRAM)
        packed = (values & np.uint64(0xFFFFFFFF00000000)) | grams.astype(np.uint64)
        at = (_sliding_min(packed, reach + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        at = at[np.r_[True, at[1:] != at[:-1]]]
        left, right = np.maximum(at - reach, 0), np.minimum(at + length, len(piece))
        around = hashes[1].between(sums[1], left, right)
        around ^= ((at - left) * 1024 + (right - at)).astype(np.uint64) * np.uint64(_ODD)
        found.append((at + low, values[at - first], around))
    places, grams, around = (np.concatenate(x) for x in zip(*found))
    keep = np.r_[True, places[1:] != places[:-1]]
    return places[keep], grams[keep].view(np.int64), around[keep].view(np.int64)


def _anchor_rows(length: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = RollingHash(0), RollingHash(1)
        for batch in batches:
            for begin in range(0, len(batch), 500):
                ids, found = [], []
                for doc_id, text in zip(batch["id"].iloc[begin:begin + 500], batch["text"].iloc[begin:begin + 500]):
                    data = text.encode("utf-8", "surrogatepass")
                    if len(data) >= length:
                        found.append(find_anchors(data, length, hashes))
                        ids.append(np.full(len(found[-1][0]), doc_id))
                if found:
                    places, grams, around = (np.concatenate(x) for x in zip(*found))
                    yield pd.DataFrame({"id": np.concatenate(ids), "at": places, "gram": grams, "around": around})
    return rows


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share at least ``known`` bytes."""
    end = min(len(a), len(b))
    while known < end:
        size = min(32, end - known)
        if a[known:known + size] == b[known:known + size]:
            known += size
        else:
            return known + len(commonprefix([a[known:known + size], b[known:known + size]]))
    return end


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs of (prefix shared with the entry before, string, ...) into one.

    A loser tree holds the runs' heads.  Each head knows how much it shares with the last
    winner: the one that shares more is smaller, and only heads that share equally much are
    compared, behind that prefix.
    """
    count = len(runs)
    feeds = [iter(run) for run in runs]
    heads = [next(feed, None) for feed in feeds]
    shared = [0] * count
    losers = [0] * count

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser)"""
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        one, two = heads[a][1], heads[b][1]
        common = shared_prefix(one, two, shared[a])
        winner, loser = (a, b) if one[common:common + 1] <= two[common:common + 1] else (b, a)
        shared[loser] = common
        return winner, loser

    def build(node: int) -> int:
        if node >= count:
            return node - count
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    best = build(1) if count > 1 else 0
    while heads[best] is not None:
        yield (shared[best], *heads[best][1:])
        heads[best] = next(feeds[best], None)
        shared[best] = heads[best][0] if heads[best] else 0
        node = (best + count) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _front_coded(entries: list[tuple]) -> list[tuple]:
    """Sort (string, left, id, at, part) and replace what a string shares with the one before by its length."""
    entries.sort()
    coded, before = [], b""
    for string, *rest in entries:
        common = shared_prefix(before, string, 0)
        coded.append((common, string[common:], *rest))
        before = string
    return coded


def _decoded(run: pd.DataFrame) -> list[tuple]:
    entries, before = [], b""
    for common, rest, *others in zip(*(run[name] for name in RUN_COLUMNS)):
        before = before[:common] + rest
        entries.append((common, before, *others))
    return entries


def _sorted_runs(length: int):
    """Suffixes at the listed anchors, as front-coded sorted runs for each merge group."""
    def emitted(groups: dict) -> Iterator[dict]:
        for group, entries in groups.items():
            frame = pd.DataFrame(_front_coded(entries), columns=RUN_COLUMNS)
            # each run travels as one row, so that its order survives the exchange
            yield {"group": group} | {c: frame[c].tolist() for c in frame}

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups, count = {}, 0
        for batch in batches:
            for doc_id, text, anchors in zip(batch["id"], batch["text"], batch["anchors"]):
                data = text.encode("utf-8", "surrogatepass")
                for anchor in anchors:
                    at = anchor["at"]
                    string = (anchor["gram"] % (1 << 64)).to_bytes(8, "big") + data[at:at + length]
                    left = data[max(0, at - length + GRAM):at][::-1]
                    groups.setdefault(anchor["group"], []).append(
                        (string, left, doc_id, at, anchor["part"]))
                    count += 1
            if count >= RUN_ENTRIES:
                yield pd.DataFrame(emitted(groups))
                groups, count = {}, 0
        if groups:
            yield pd.DataFrame(emitted(groups))
    return runs


def _reaches(prefixes: np.ndarray, i: int) -> np.ndarray:
    """The prefix that sorted string ``i`` shares with every string.

    ``prefixes[i]`` is what string i shares with string i - 1; two strings share the minimum
    between them.
    """
    below = np.minimum.accumulate(prefixes[i:0:-1])[::-1] if i else prefixes[:0]
    return np.r_[below, 0, np.minimum.accumulate(prefixes[i + 1:])]


def match_extents(members: list[tuple], length: int) -> list[tuple]:
    """(id, start, end) of the matches around the anchors of one gram.

    ``members`` are (prefix shared with the one before, string, left, id, at, part), sorted.
    Two anchors match if the bytes they share on both sides make up ``length``.  Where two parts
    meet, only what reaches further than the matches inside the own part is new.
    """
    prefixes = np.array([m[0] - 8 for m in members])
    lefts = [m[2] for m in members]
    order = sorted(range(len(lefts)), key=lefts.__getitem__)
    rank = np.argsort(order)
    left_prefixes = np.array([0] + [shared_prefix(lefts[a], lefts[b], 0) for a, b in zip(order, order[1:])])
    part = np.array([m[5] for m in members])
    met = len(set(part.tolist()) - {KNOWN}) > 1
    found = []
    for i in np.flatnonzero(part != KNOWN).tolist():
        right, left = _reaches(prefixes, i), _reaches(left_prefixes, rank[i])[rank]
        matching = left + right >= length
        matching[i] = False
        if not matching.any():
            continue
        reach = int(left[matching].max()), int(right[matching].max())
        inside = matching & (part == part[i])
        if met and inside.any() and reach == (int(left[inside].max()), int(right[inside].max())):
            continue
        found.append((members[i][3], members[i][4] - reach[0], members[i][4] + reach[1]))
    return found


def _merge_group(length: int):
    def merged(runs: pd.DataFrame) -> pd.DataFrame:
        found, members = [], []
        decoded = [_decoded(dict(zip(RUN_COLUMNS, row))) for row in
                   zip(*(runs[name] for name in RUN_COLUMNS))]
        for entry in merge_runs(decoded):
            if members and entry[0] < 8:  # another gram
                found += match_extents(members, length) if len(members) > 1 else []
                members = []
            members.append(entry)
        if len(members) > 1:
            found += match_extents(members, length)
        return pd.DataFrame(found, columns=["id", "start", "end"], dtype="int64")
    return merged


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """(``id``, ``start``, ``end``) byte spans whose union is covered by repeated strings.

    ``docs`` has ``id`` and ``text``.  Spans of a document may overlap.
    """
    anchors = written(docs.mapInPandas(_anchor_rows(length), "id long, at long, gram long, around long"),
                      "anchors")
    contents = written(anchors.groupBy("gram", "around").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "at")).alias("first")), "surroundings")
    grams = contents.groupBy("gram").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest"))
    full = contents.where("copies > 1").select("gram", "around")
    whole = anchors.join(full, ["gram", "around"]).select(
        "id", F.greatest(F.col("at") - (length - GRAM), F.lit(0)).alias("start"),
        (F.col("at") + length).alias("end"))

    open_grams = grams.where("kinds > 1 and fewest = 1").select("gram", "kinds")
    chosen = written(contents.join(open_grams, "gram").select(
        "gram", "around", "first", "copies", "kinds"), "open")
    ranges = max(16, chosen.count() // RANGE_ENTRIES)
    parts = F.when(F.col("kinds") <= PART_ENTRIES, 1) \
        .otherwise(F.ceil(2 * F.col("kinds") / PART_ENTRIES)).cast("int")
    own = F.pmod(F.xxhash64("around"), parts).cast("int")
    shared = F.pmod(F.xxhash64("gram"), F.lit(ranges)).cast("string")
    cells = F.when(parts == 1, F.array(shared)).otherwise(
        F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.concat_ws(
            "/", F.col("gram").cast("string"), F.least(own, other).cast("string"),
            F.greatest(own, other).cast("string"))))
    wanted = chosen.withColumn("group", F.explode(cells)).select(
        F.col("first.id").alias("id"),
        F.struct(F.col("first.at").alias("at"), "gram", "group", F.when(F.col("copies") > 1, KNOWN)
                 .otherwise(own).cast("long").alias("part")).alias("anchor"))
    by_doc = wanted.groupBy("id").agg(F.collect_list("anchor").alias("anchors"))
    run_schema = ("group string, common array<long>, rest array<binary>, left array<binary>, "
                  "id array<long>, at array<long>, part array<long>")
    matches = docs.join(by_doc, "id").mapInPandas(_sorted_runs(length), run_schema) \
        .groupBy("group").applyInPandas(_merge_group(length), "id long, start long, end long")
    return whole.union(matches)


def _cut(data: bytes, spans: list) -> tuple[bytes, int, int]:
    """What remains of ``data`` outside the spans, the bytes removed, and the runs removed."""
    kept, done, removed, runs = [], 0, 0, 0
    end = -1
    for start, stop in sorted(spans):
        stop = min(stop, len(data))
        if start > end:
            kept.append(data[done:start])
            runs += 1
            removed += stop - start
        elif stop > end:
            removed += stop - end
        end = max(end, stop)
        done = end
    kept.append(data[done:])
    return b"".join(kept), removed, runs


def _cut_rows(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, own in zip(texts, spans):
        data = text.encode("utf-8", "surrogatepass")
        listed = [] if own is None else [(s["start"], s["end"]) for s in own]
        rows.append((len(data), *_cut(data, listed)))
    return pd.DataFrame(rows, columns=["n_bytes", "kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, id_col: str, text_col: str, length: int = 400) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts anywhere else.

    Texts are UTF-8 bytes; a null text is empty.  Returns ``id_col``, ``n_bytes``, ``kept`` (the
    remaining bytes, which may cut characters), ``n_removed`` and ``n_spans``, one row per input
    row.  Ids must be unique and not null; a document without an id keeps its text.
    """
    rows = docs.select(column(id_col).cast("long").alias("id"), text_of(text_col).alias("text"))
    spans = repeated_spans(rows.where("id is not null"), length) \
        .groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    cut = F.pandas_udf(_cut_rows, "struct<n_bytes:long,kept:binary,n_removed:long,n_spans:long>")
    return rows.join(spans, "id", "left").select(F.col("id").alias(id_col), cut("text", "spans").alias("c")) \
        .select(id_col, "c.*")
