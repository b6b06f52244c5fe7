"""Mining word collocations: phrases that occur far more often than their parts would by chance.

Phrases grow word by word, and only frequent ones grow: every phrase of k + 1 words consists of two
frequent phrases of k words, one word apart.  So each level runs the same steps on the numbers of
the level before:

1. texts are held as chunks of codes; neighbouring codes are pairs, counted inside the chunk in
   tiles of a square whose sides are the chunk's phrases by frequency.  A crowded tile is counted
   by address in one array, all others together as sorted coordinates;
2. the chunks' counts are summed by pair, in buckets of pairs; pairs that stay rare are dropped
   for good;
3. frequent pairs are numbered, and each chunk learns the numbers of its own pairs.

Only distinct pairs of a chunk travel, with their counts, so no word or language makes a hot key.
A chunk sends its pairs of one bucket as one sorted and packed row of a few bytes a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyml.llm.common import LOWER_ASCII, column, text_of, written

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
UNKNOWN_LANG = "und"

# Texts of one language are numbered in chunks of about this many bytes.
CHUNK_BYTES = 8 << 20
# Sides of a counting tile; a tile with this share of its cells in occurrences is counted densely.
TILE = 256
CROWDED = TILE * TILE // 4
# Pairs are summed in buckets, one for this many words of text; no bucket has more pairs than that on average.
BUCKET_WORDS = 2 << 20

# Everything that ends a piece of text becomes a line break, a tab becomes a space.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
PLAIN_TEXT = LOWER_ASCII.translate(bytes.maketrans(PIECE_ENDS + b"\t", b"\n" * len(PIECE_ENDS) + b" "))
NO_WORD = -1


def encode_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of some texts, and every word's place among them in text order.

    ``NO_WORD`` stands between two pieces, so that no phrase crosses from one to the next.
    """
    data = "\n".join(texts).encode().translate(PLAIN_TEXT).replace(b"\n", b" \n ")
    words = pc.list_flatten(pc.split_pattern(pa.array([data], pa.large_binary()), b" ")).dictionary_encode()
    codes = words.indices.to_numpy(zero_copy_only=False)
    distinct = words.dictionary
    real = ~pc.is_in(distinct, pa.array([b"", b"\n"], distinct.type)).to_numpy(zero_copy_only=False)
    places = np.where(real, np.cumsum(real) - 1, NO_WORD).astype("<i4")
    empty = pc.index(distinct, pa.scalar(b"", distinct.type)).as_py()
    return distinct.filter(pa.array(real)).cast(pa.large_string()).cast(pa.string()), places[codes[codes != empty]]


def count_pairs(left: np.ndarray, right: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs as ``left * size + right``, their counts, and every pair's place among them.

    ``left`` and ``right`` are below ``size`` and small for frequent phrases, so that the first
    tiles hold most pairs.
    """
    keys = left * size + right
    width = -(-size // TILE)
    tiles = left // TILE * width + right // TILE
    numbers, tile_of, occupied = np.unique(tiles, return_inverse=True, return_counts=True)
    places = np.empty(len(keys), np.int64)
    found, counts, total = [], [], 0

    def add(chosen: np.ndarray, distinct: np.ndarray, count: np.ndarray, inverse: np.ndarray) -> int:
        places[chosen] = inverse + total
        found.append(distinct)
        counts.append(count)
        return total + len(distinct)

    crowded = np.flatnonzero(occupied >= CROWDED)
    for tile in crowded:
        chosen = np.flatnonzero(tile_of == tile)
        cells = left[chosen] % TILE * TILE + right[chosen] % TILE
        by_cell = np.bincount(cells, minlength=TILE * TILE)
        used = np.flatnonzero(by_cell)
        address = np.zeros(TILE * TILE, np.int64)
        address[used] = np.arange(len(used))
        row, col = divmod(int(numbers[tile]), width)
        total = add(chosen, (row * TILE + used // TILE) * size + col * TILE + used % TILE,
                    by_cell[used], address[cells])
    others = np.flatnonzero(occupied[tile_of] < CROWDED)
    distinct, inverse, count = np.unique(keys[others], return_inverse=True, return_counts=True)
    add(others, distinct, count, inverse)
    return np.concatenate(found), np.concatenate(counts), places


def next_level(codes: np.ndarray, marks: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pairs of neighbouring frequent phrases in a chunk.

    ``codes`` are the chunk's phrases in text order; ``marks`` those among them that are frequent
    everywhere and ``ids`` their numbers.  Returns the two numbers of every distinct pair, its
    count, and the pairs in text order with ``NO_WORD`` between stretches.
    """
    codes_end = max(int(codes.max(initial=0)), int(marks.max(initial=0))) + 1
    order = np.argsort(-np.bincount(codes[codes >= 0], minlength=codes_end)[marks], kind="stable")
    ids, marks = ids[order], marks[order]
    rank_of = np.full(codes_end + 1, NO_WORD, np.int64)
    rank_of[marks] = np.arange(len(marks))
    ranks = rank_of[codes]  # the last entry serves the gaps
    at = np.flatnonzero((ranks[:-1] >= 0) & (ranks[1:] >= 0))
    pairs, counts, places = count_pairs(ranks[at], ranks[at + 1], max(len(ids), 1))
    following = np.full(len(codes), NO_WORD, "<i4")
    following[at] = places
    kept = following >= 0
    kept[1:] |= kept[:-1]  # one gap after each stretch is enough
    size = max(len(ids), 1)
    return ids[pairs // size], ids[pairs % size], counts, following[kept]


def pack(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers of one length, compressed with the like bytes of each side by side."""
    planes = [np.ascontiguousarray(c, "<i8").view("u1").reshape(-1, 8).T for c in columns]
    return pa.compress(np.concatenate(planes).tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, columns: int, size: int) -> list[np.ndarray]:
    """The ``columns`` of ``size`` numbers each that :func:`pack` was given."""
    planes = np.frombuffer(pa.decompress(data, columns * 8 * size, "zstd", asbytes=True), "u1")
    return [np.ascontiguousarray(c.T).view("<i8").ravel() for c in planes.reshape(columns, 8, size)]


def _steps(numbers: np.ndarray) -> np.ndarray:
    """Differences of sorted numbers, which pack better; ``cumsum`` undoes it."""
    return np.diff(numbers, prepend=0)


def bucket_of(left: np.ndarray, right: np.ndarray, buckets: int) -> np.ndarray:
    mixed = (left.astype("u8") * np.uint64(0x9E3779B97F4A7C15) + right.astype("u8")) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed >> np.uint64(32)) % np.uint64(buckets)).astype("i8")


WORDS_TYPE = "chunk long, lang string, codes binary, code int, word string, n long"


def _word_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = TaskContext.get().partitionId() << 32
    for batch in batches:
        for lang in pc.unique(batch.column("lang")):
            texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
            sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes // CHUNK_BYTES)) + 1):
                words, codes = encode_words(texts.slice(part[0], len(part)).to_pylist())
                counts = np.bincount(codes[codes >= 0], minlength=len(words))
                head = pa.table({"chunk": [chunk], "lang": [lang.as_py()], "codes": [codes.tobytes()]})
                rest = pa.table({"chunk": np.full(len(words), chunk), "lang": pa.repeat(lang.as_py(), len(words)),
                                 "code": np.arange(len(words), dtype="i4"), "word": words, "n": counts})
                yield from pa.concat_tables([head, rest], promote_options="default").to_batches()
                chunk += 1


PAIRS_TYPE = "chunk long, lang string, codes binary, bucket long, start long, size long, pairs binary"


def _pair_chunk(buckets: int):
    """One chunk's next level, from its codes and the numbers of its frequent phrases.

    Gives one row with the chunk's codes, and for each bucket one with the pairs that fall into it.
    Pairs have their codes in the order of buckets, so a row needs only the first of them.
    """
    def next_rows(chunk: pa.Table, frequent: pa.Table) -> pa.Table:
        if "places" in frequent.column_names:
            known = [unpack(data, 2, size) for data, size in zip(
                frequent.column("places").to_pylist(), frequent.column("size").to_pylist())]
            marks, ids = (np.concatenate([np.cumsum(k[i]) for k in known] or [np.empty(0, "i8")]) for i in (0, 1))
        else:
            marks, ids = (frequent.column(name).to_numpy() for name in ("code", "id"))
        left, right, counts, codes = next_level(np.frombuffer(chunk.column("codes")[0].as_py(), "<i4"), marks, ids)
        bucket = bucket_of(left, right, buckets)
        order = np.lexsort((right, left, bucket))
        code_of = np.full(len(order) + 1, NO_WORD, "<i4")  # the last entry serves the gaps
        code_of[order] = np.arange(len(order))
        left, right, counts, bucket = left[order], right[order], counts[order], bucket[order]
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        ends = np.append(starts[1:], len(order))[:len(starts)]
        number, lang = chunk.column("chunk")[0].as_py(), chunk.column("lang")[0].as_py()
        head = pa.table({"chunk": [number], "lang": [lang], "codes": [code_of[codes].tobytes()]})
        rest = pa.table({
            "chunk": np.full(len(starts), number), "lang": pa.repeat(pa.scalar(lang, pa.string()), len(starts)),
            "bucket": bucket[starts], "start": starts, "size": ends - starts,
            "pairs": pa.array([pack(_steps(left[a:b]), right[a:b], counts[a:b]) for a, b in zip(starts, ends)],
                              pa.binary())})
        return pa.concat_tables([head, rest], promote_options="default")
    return next_rows


SUMS_TYPE = "id long, left long, right long, n long, of_chunk long, size long, places binary"


def _sum_bucket(min_count: int):
    """A bucket's frequent pairs, summed over all chunks and numbered, and where the chunks hold them."""
    def sums(rows: pa.Table) -> pa.Table:
        sizes = rows.column("size").to_pylist()
        parts = [unpack(data, 3, size) for data, size in zip(rows.column("pairs").to_pylist(), sizes)]
        left = np.concatenate([np.cumsum(p[0]) for p in parts])
        right, counts = (np.concatenate([p[i] for p in parts]) for i in (1, 2))
        order = np.lexsort((right, left))
        left, right = left[order], right[order]
        first = np.append(True, (np.diff(left) != 0) | (np.diff(right) != 0))
        unit = np.empty(len(order), np.int64)
        unit[order] = np.cumsum(first) - 1
        totals = np.add.reduceat(counts[order], np.flatnonzero(first))
        frequent = totals >= min_count
        ids = np.where(frequent, (rows.column("bucket")[0].as_py() << 32) + np.cumsum(frequent), NO_WORD)
        units = pa.table({"id": ids[frequent], "left": left[first][frequent], "right": right[first][frequent],
                          "n": totals[frequent]})
        held, end = [], 0
        for chunk, start, size in zip(rows.column("chunk").to_pylist(), rows.column("start").to_pylist(), sizes):
            own = ids[unit[end:end + size]]
            end += size
            at = np.flatnonzero(own >= 0)
            if len(at):
                held.append((chunk, len(at), pack(_steps(start + at), _steps(own[at]))))
        chunks, lengths, places = zip(*held) if held else ((), (), ())
        return pa.concat_tables([units, pa.table({
            "of_chunk": pa.array(chunks, pa.int64()), "size": pa.array(lengths, pa.int64()),
            "places": pa.array(places, pa.binary())})], promote_options="default")
    return sums


def _frequent_words(chunks: DataFrame, min_count: int) -> DataFrame:
    """Frequent words of each language where the chunks hold them; the first such place numbers the word."""
    same = Window.partitionBy("lang", "word")
    return written(
        chunks.where("code is not null").withColumn("place", F.monotonically_increasing_id())
        .withColumn("total", F.sum("n").over(same)).withColumn("id", F.min("place").over(same))
        .where(F.col("total") >= min_count)
        .select("chunk", "code", "id", *(F.when(F.col("place") == F.col("id"), F.col(c)).alias(c)
                                         for c in ("lang", "word", "total"))), "phrase-places")


def mine_phrases(docs: DataFrame, text_col: str, lang_col: str, max_words: int = MAX_WORDS,
                 min_count: int = MIN_COUNT) -> DataFrame:
    """All frequent phrases of two words and more: one row per language and phrase.

    Returns ``lang``, ``phrase`` (words joined by a space), ``n`` (words of the language), ``a``
    (the phrase's occurrences), ``heads`` and ``tails`` (occurrences of its first and last 1, 2, ... words)
    and ``longest`` (occurrences of the most frequent phrase one word longer that holds it, or null).
    A null language is called ``und``.  Null texts have no words; repeated rows count as often as
    they occur; other columns are ignored.
    """
    rows = docs.select(F.coalesce(column(lang_col).cast("string"), F.lit(UNKNOWN_LANG)).alias("lang"),
                       text_of(text_col).alias("text"))
    chunks = written(rows.mapInArrow(_word_chunks, WORDS_TYPE), "phrase-words")
    sizes = written(chunks.where("code is not null").groupBy("lang").agg(F.sum("n").alias("n")),
                    "phrase-languages")
    buckets = (sizes.agg(F.sum("n")).first()[0] or 0) // BUCKET_WORDS + 1
    words = _frequent_words(chunks, min_count)
    level = words.where("word is not null").select(
        "id", "lang", F.col("word").alias("phrase"), F.col("total").alias("n"), F.array("total").alias("heads"),
        F.array("total").alias("tails"))
    own = words.select(F.col("chunk").alias("of_chunk"), "code", "id")
    found = []
    for _ in range(max_words - 1):
        codes = chunks.where("codes is not null").select("chunk", "lang", "codes")
        chunks = written(codes.groupBy("chunk").cogroup(own.groupBy("of_chunk")).applyInArrow(
            _pair_chunk(buckets), PAIRS_TYPE), "phrase-pairs")
        sums = written(chunks.where("pairs is not null").select("bucket", "chunk", "start", "size", "pairs")
                       .groupBy("bucket").applyInArrow(_sum_bucket(min_count), SUMS_TYPE), "phrase-sums")
        totals = sums.where("id is not null").select("id", "left", "right", "n")
        own = sums.where("places is not null").select("of_chunk", "size", "places")
        first = level.select(F.col("id").alias("left"), "lang", "phrase", "heads")
        last = level.select(F.col("id").alias("right"), F.substring_index("phrase", " ", -1).alias("last"), "tails")
        longer = written(totals.join(first, "left").join(last, "right").select(
            "id", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "n",
            F.concat("heads", F.array("n")).alias("heads"), F.concat("tails", F.array("n")).alias("tails"),
            "left", "right"), "phrases")
        holders = longer.select(F.explode(F.array("left", "right")).alias("id"), "n") \
            .groupBy("id").agg(F.max("n").alias("longest"))
        found.append(level.join(holders, "id", "left"))
        level = longer.drop("left", "right")
    found.append(level.withColumn("longest", F.lit(None).cast("long")))
    listed = found[1]
    for more in found[2:]:
        listed = listed.unionByName(more)
    return listed.withColumnRenamed("n", "a").join(sizes, "lang").drop("id")


# Cutting a phrase of m words after its first k: heads[k - 1] and tails[m - k - 1] are the parts'
# occurrences.  Decimals of 38 digits keep the products exact.
WEAKEST_CUT = """array_min(transform(sequence(1, size(heads) - 1), k -> named_struct(
    'score', (cast(1000 as decimal(4, 0)) * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0)))
             div (cast(heads[k - 1] as decimal(19, 0)) * cast(tails[size(heads) - k - 1] as decimal(19, 0))),
    'k', k, 'l', heads[k - 1], 'r', tails[size(heads) - k - 1])))"""


def top_collocations(docs: DataFrame, text_col: str, lang_col: str, top: int = TOP, held_percent: int = 100,
                     max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """The ``top`` phrases of each language by how much their parts attract each other.

    The score is 1000 times the ratio of a phrase's occurrences to those expected if its two parts
    were independent, rounded down, for the cut where it is lowest (the first such cut).  A phrase
    is left out when a longer one that holds it has ``held_percent`` of its occurrences.
    Equal scores are ordered by occurrences, then by the phrase's bytes.
    """
    kept = mine_phrases(docs, text_col, lang_col, max_words, min_count).where(
        F.col("longest").isNull() | (100 * F.col("longest") < held_percent * F.col("a")))
    scored = kept.withColumn("cut", F.expr(WEAKEST_CUT))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n",
        F.col("cut.score").alias("score"))
