"""Fill-in-the-middle training texts: a document's middle moves behind its end.

A text is cut between lines at two places that a hash of its id draws.  Every batch of
documents passes through one columnar pipeline: texts split into lists of lines, the lists
flattened with the index of their document, each line's ordinal compared with the document's two
cuts, and prefix, suffix and middle joined again from the lines of their role.  No step looks
at a single document or line in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyml.llm.common import column, own_name, text_of

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = "<[PSM]>"
SEED = 7
# Documents are joined in parts of about this many bytes, which bounds a task's memory.
PART_BYTES = 32 << 20
RESULTS = ("n_units", "form", "prefix_chars", "middle_chars", "output")


class Rates(NamedTuple):
    """Per cent of documents that are cut, and per cent of those whose suffix comes first."""

    cut: int = 100
    suffix_first: int = 50


def _joined(lines: pa.Array, parents: np.ndarray, role: np.ndarray, rows: int) -> pa.Array:
    """Per document, its lines where ``role`` holds, as one string."""
    counts = np.bincount(parents[role], minlength=rows)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines.filter(pa.array(role)))
    return pc.binary_join(lists, "")


def rearrange(texts: pa.Array, draws: np.ndarray, rates: Rates) -> list[pa.Array]:
    """The columns of ``RESULTS`` for texts and their four drawn numbers each."""
    rows = len(texts)
    pieces = pc.split_pattern(texts, "\n")
    parents = pc.list_parent_indices(pieces).to_numpy(zero_copy_only=False)
    lengths = pc.list_value_length(pieces).to_numpy(zero_copy_only=False)
    firsts = np.cumsum(lengths) - lengths
    ordinals = np.arange(len(parents)) - firsts[parents]
    flat = pc.list_flatten(pieces)
    last = ordinals == lengths[parents] - 1
    # a line keeps its break; what follows the last break is a line only if it is not empty
    lines = pc.if_else(pa.array(last), flat, pc.binary_join_element_wise(flat, "\n", ""))
    real = ~last | (pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0)
    lines, parents, ordinals = lines.filter(pa.array(real)), parents[real], ordinals[real]

    counts = np.bincount(parents, minlength=rows)
    places = draws[:, :2] % (counts + 1)[:, None]
    low, high = places.min(axis=1), places.max(axis=1)
    prefix = _joined(lines, parents, ordinals < low[parents], rows)
    middle = _joined(lines, parents, (ordinals >= low[parents]) & (ordinals < high[parents]), rows)
    suffix = _joined(lines, parents, ordinals >= high[parents], rows)

    marked = pc.match_substring_regex(texts, MARKS).to_numpy(zero_copy_only=False)
    plain = (counts == 0) | marked | (draws[:, 2] % 100 >= rates.cut)
    suffix_first = pa.array(draws[:, 3] % 100 < rates.suffix_first)
    cut = pa.array(~plain)
    output = pc.if_else(suffix_first,
                        pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
                        pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, ""))
    nothing = pa.scalar(None, pa.int64())
    return [
        pa.array(counts, pa.int64()),
        pc.if_else(cut, pc.if_else(suffix_first, "spm", "psm"), "plain"),
        pc.if_else(cut, pc.utf8_length(prefix).cast(pa.int64()), nothing),
        pc.if_else(cut, pc.utf8_length(middle).cast(pa.int64()), nothing),
        pc.if_else(cut, output, texts),
    ]


def parts_of(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``PART_BYTES`` of text each, one row at least."""
    ends = np.cumsum(pc.binary_length(batch.column(text)).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + PART_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def draws_of(id_col: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the row's id and the seed alone."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(column(id_col).cast("string"), F.lit("")))
    digest = F.sha2(key, 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"h{i + 1}")
            for i in range(4)]


def fill_in_middle(docs: DataFrame, id_col: str, text_col: str, rates: Rates = Rates(),
                   seed: int = SEED) -> DataFrame:
    """One row per input row: ``id_col`` and the columns of ``RESULTS``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``: empty texts,
    texts that hold one of the three marks and those outside ``rates.cut`` stay as they are, with
    null lengths.  A null text counts as empty.  Rows that repeat an id are cut at the same draws,
    rows without an id share theirs.  Other columns are left out.
    """
    own_name(id_col, RESULTS)
    rows = docs.select(column(id_col).alias("id"), text_of(text_col).alias("text"), *draws_of(id_col, seed))

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_of(batch, "text"):
                draws = np.column_stack([part.column(f"h{i}").to_numpy() for i in range(1, 5)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *rearrange(part.column("text"), draws, rates)], ["id", *RESULTS])

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(rearranged, f"id {kind}, n_units long, form string, prefix_chars long, "
                                        "middle_chars long, output string")
    return found.select(F.col("id").alias(id_col), *RESULTS)


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged: the parts between the marks, in their first order."""
    parts = F.split(output, MARKS)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(output))
