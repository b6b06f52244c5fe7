"""Removing lines that an earlier document already holds.

Each line is reduced to a hash of its key.  The hashes are range-partitioned and sorted by
document and position, so one streaming pass sees a key's first document before all others.
Ranges are cut by (key, document, position): a key that fills many partitions is split among
them.  Such a partition cannot know whether its first key began earlier; it passes on the few
rows concerned and the first document it saw of its edge keys, and a small join settles them.
What returns is a compressed bitmap of kept lines per changed document, never text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyml.llm.common import ASCII_SPACE, LOWER_ASCII, column, text_of, written

MIN_CHARS = 10
NO_ID = -(1 << 63)  # stands for a null id while sorting


def line_key(line: str, min_chars: int) -> bytes | None:
    """Hash of the stripped line in ASCII lower case, or None when it is too short to count."""
    key = line.strip(ASCII_SPACE)
    if len(key) < min_chars:
        return None
    return hashlib.blake2b(key.encode("utf-8", "surrogatepass").translate(LOWER_ASCII),
                           digest_size=16).digest()


def _line_rows(min_chars: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, ids, places = [], [], []
            for doc_id, text in zip(batch["id"], batch["text"]):
                for place, line in enumerate(text.split("\n")):
                    key = line_key(line, min_chars)
                    if key is not None:
                        keys.append(key)
                        ids.append(doc_id)
                        places.append(place)
            yield pd.DataFrame({"key": keys, "id": np.array(ids, "int64"),
                                "line": np.array(places, "int32")})
    return rows


def _stream_first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of later documents (role ``drop``), and what the partition's edges leave open.

    ``open`` rows belong to the first document of the partition's first key; ``first`` rows
    name the first document seen of the first and of the last key.
    """
    opening = key = first = None
    for batch in batches:
        keys, ids = batch["key"].to_numpy(), batch["id"].to_numpy()
        if not len(keys):
            continue
        starts = np.flatnonzero(np.r_[keys[0] != key, keys[1:] != keys[:-1]])
        lengths = np.diff(np.r_[starts, len(keys)])
        carried = np.full(len(keys) - int(lengths.sum()), first if first is not None else 0, "int64")
        firsts = np.r_[carried, np.repeat(ids[starts], lengths)]
        if opening is None:
            opening = (keys[0], ids[0])
        key, first = keys[-1], int(firsts[-1])
        role = np.where(ids != firsts, "drop", "")
        role[(keys == opening[0]) & (ids == opening[1])] = "open"
        yield batch.assign(role=role)[role != ""]
    if opening is not None:
        edges = [opening, (key, first)]
        yield pd.DataFrame({"key": [k for k, _ in edges], "id": np.array([i for _, i in edges], "int64"),
                            "line": np.zeros(2, "int32"), "role": "first"})


def _bitmap(lines: pd.Series) -> pd.Series:
    def packed(dropped: np.ndarray) -> bytes:
        keep = np.ones((int(dropped.max()) // 8 + 1) * 8, bool)  # whole bytes; lines behind stay
        keep[dropped] = False
        return zlib.compress(np.packbits(keep).tobytes())
    return lines.map(packed)


def keep_bitmaps(docs: DataFrame, id_col: str, text_col: str, min_chars: int = MIN_CHARS) -> DataFrame:
    """(``id``, ``keep``) for each document that loses lines.

    ``keep`` is a zlib-compressed bitmap, one bit per line from the first on; lines behind its
    end stay.  Keys of at least ``min_chars`` code points stay in the smallest id that holds
    them, all their lines there included.  A null id counts as the smallest; rows that share
    an id count as one document and lose the same line numbers.
    """
    base = docs.select(F.coalesce(column(id_col), F.lit(NO_ID)).cast("long").alias("id"),
                       text_of(text_col).alias("text"))
    lines = written(base.mapInPandas(_line_rows(min_chars), "key binary, id long, line int"), "lines")
    ordered = lines.repartitionByRange("key", "id", "line").sortWithinPartitions("key", "id", "line")
    found = written(ordered.mapInPandas(_stream_first, "key binary, id long, line int, role string"),
                    "line-roles")
    firsts = found.where("role = 'first'").groupBy("key").agg(F.min("id").alias("first_id"))
    late = found.where("role = 'open'").join(firsts, "key").where(F.col("id") > F.col("first_id"))
    dropped = found.where("role = 'drop'").select("id", "line").union(late.select("id", "line"))
    bitmap = F.pandas_udf(_bitmap, "binary")
    return dropped.groupBy("id").agg(F.collect_set("line").alias("lines")) \
        .select("id", bitmap("lines").alias("keep"))


def _kept_text(text: str, keep: bytes | None) -> tuple[str, int, int]:
    lines = text.split("\n")
    if keep is None:
        return text, len(lines), 0
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), "uint8"))[:len(lines)]
    kept = [line for line, bit in zip(lines, bits) if bit] + lines[len(bits):]
    return "\n".join(kept), len(lines), len(lines) - len(kept)


def _apply(texts: pd.Series, keeps: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_kept_text(t, k) for t, k in zip(texts, keeps)],
                        columns=["text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, id_col: str, text_col: str,
                        min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with ``__kept``: a struct of the remaining text, ``n_lines`` and ``n_dropped``.

    A null or empty text is one empty line.  Every input row stays, in all its columns.
    """
    maps = keep_bitmaps(docs, id_col, text_col, min_chars).select(
        F.col("id").alias("__id"), F.col("keep").alias("__keep"))
    own_id = F.coalesce(column(id_col), F.lit(NO_ID)).cast("long")
    joined = docs.withColumn("__own", own_id).join(maps, F.col("__own") == F.col("__id"), "left")
    apply = F.pandas_udf(_apply, "struct<text:string,n_lines:long,n_dropped:long>")
    return joined.select(*[column(c) for c in docs.columns],
                         apply(text_of(text_col), "__keep").alias("__kept"))
