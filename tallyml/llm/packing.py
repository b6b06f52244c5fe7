"""Hierarchical packing of tokenized documents into training sequences.

Documents are cut into full windows of the longest context; what remains of each is routed to
the smallest context tier that holds it.  Tiers are packed from the longest to the shortest:
a window starts with the longest piece of its tier, and its gap is filled with the longest
pieces that fit, from shorter tiers too.  When nothing fits, a piece is cut to size and its
rest stays in the pool.  Only the last window of a block of documents can be left unfilled.
The windows of a tier are then dealt to step groups of equal token counts, so that every group
has about the same attention cost.

Every task packs the documents it reads, block by block, in bounded memory; nothing is
shuffled.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyml.llm.common import column, text_of

TIERS = (256, 512, 1024)
BLOCK_TOKENS = 4_000_000
STEP_TOKENS = 65_536
BATCH_CHARS = 1_000_000
CACHE_WORDS = 400_000
PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                "sequence_id long, offset long, tier int, step_id long")

# The pre-tokenization pattern of byte-level BPE files of this family.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space that a cut before each space would tear apart.
SPACE_RUN = re.compile(r"(?<=\s) (?:\s|\Z)")


def load_encoding(tokenizer_file: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a ``tokenizers`` JSON file.

    Such files write each byte as a printable character: itself where it is printable,
    else the next free one from U+0100 on.  A file that changes texts first, or that splits them
    into words in another way than ``SPLIT``, is refused: its ids would be wrong.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    splitting = {"use_regex": True} | (spec.get("pre_tokenizer") or {})
    if (spec.get("normalizer") or spec["model"].get("end_of_word_suffix") or splitting.get("type") != "ByteLevel"
            or splitting.get("add_prefix_space") or not splitting["use_regex"]):
        raise ValueError(f"{tokenizer_file} is no plain byte-level vocabulary")
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    to_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(to_byte[c] for c in token): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(tokenizer_file, pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens=special)


class WordCachingTokenizer:
    """Token ids of texts as little-endian 32-bit numbers, remembering the ids of each word.

    A token never spans the place before a single space, so texts are cut there.  Words not
    yet known are encoded together and told apart by the space that starts each.
    """

    def __init__(self, tokenizer_file: str):
        self.encoding = load_encoding(tokenizer_file)
        self.special = self.encoding.special_tokens_set
        starts = [self.encoding.decode_single_token_bytes(i)[:1] == b" "
                  for i in range(self.encoding.n_vocab)]
        self.starts_word = np.array(starts)
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special=self.special).astype("<u4")

    def _learn(self, words: set[str]) -> None:
        ordered = list(words)
        ids = self._encode(" " + " ".join(ordered))
        data = ids.tobytes()
        cuts = [*(np.flatnonzero(self.starts_word[ids]) * 4).tolist(), len(data)]
        self.known.update(zip(ordered, [data[a:b] for a, b in zip(cuts, cuts[1:])]))

    def encode_all(self, texts: Sequence[str]) -> list[bytes]:
        split = [None if SPACE_RUN.search(t) else t.split(" ") for t in texts]
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        known = self.known
        unknown = {w for words in split if words for w in words[1:] if w not in known}
        if unknown:
            self._learn(unknown)
        return [self._encode(text).tobytes() if words is None else
                self._encode(words[0]).tobytes() + b"".join(map(known.__getitem__, words[1:]))
                for text, words in zip(texts, split)]


def pack(lengths: Sequence[int], tiers: Sequence[int] = TIERS) -> list[tuple[int, list]]:
    """Windows as (tier, [(document, start, length), ...]) holding every token once."""
    longest = max(tiers)
    windows, pool, present = [], [[] for _ in range(longest + 1)], 0
    for doc, length in enumerate(lengths):
        whole = length - length % longest
        windows += [(longest, [(doc, at, longest)]) for at in range(0, whole, longest)]
        if length > whole:
            pool[length - whole].append((doc, whole))
            present |= 1 << (length - whole)

    def take(most: int) -> tuple[int, int, int] | None:
        nonlocal present
        size = (present & ((2 << most) - 1)).bit_length() - 1
        if size < 1:
            return None
        doc, start = pool[size].pop()
        if not pool[size]:
            present ^= 1 << size
        return doc, start, size

    while present:
        piece = take(longest)
        tier = min(t for t in tiers if t >= piece[2])
        pieces, gap = [piece], tier - piece[2]
        while gap and present:
            piece = take(gap)
            if piece is None:
                doc, start, size = take(longest)
                piece = doc, start, gap
                pool[size - gap].append((doc, start + gap))
                present |= 1 << (size - gap)
            pieces.append(piece)
            gap -= piece[2]
        windows.append((tier, pieces))
    return windows


def balance_steps(windows: Sequence[tuple[int, list]], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step number per window: one tier and token count per step, attention cost spread evenly."""
    steps, first = [0] * len(windows), 0
    for tier in sorted({t for t, _ in windows}):
        own = [i for i, (t, _) in enumerate(windows) if t == tier]
        own.sort(key=lambda i: -sum(length * length for _, _, length in windows[i][1]))
        count = -(-len(own) * tier // step_tokens)
        for rank, i in enumerate(own):
            lap, place = divmod(rank, count)
            steps[i] = first + (count - 1 - place if lap % 2 else place)
        first += count
    return steps


_tokenizers: dict[str, WordCachingTokenizer] = {}  # kept between the tasks of a worker


def _pack_partition(tokenizer_file: str, tiers: Sequence[int]):
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list]]:
        tokenizer = _tokenizers.get(tokenizer_file)
        if tokenizer is None:
            tokenizer = _tokenizers[tokenizer_file] = WordCachingTokenizer(tokenizer_file)
        doc_ids, encoded, tokens = [], [], 0
        for batch in batches:
            texts, group, chars = batch["text"].tolist(), [], 0
            for i, text in enumerate(texts):
                group.append(text)
                chars += len(text)
                if chars >= BATCH_CHARS or i == len(texts) - 1:
                    for ids in tokenizer.encode_all(group):
                        encoded.append(ids + bytes(4))
                        tokens += len(ids) // 4 + 1
                    doc_ids += batch["id"].iloc[i + 1 - len(group):i + 1].tolist()
                    group, chars = [], 0
                    if tokens >= BLOCK_TOKENS:
                        yield doc_ids, encoded
                        doc_ids, encoded, tokens = [], [], 0
        if encoded:
            yield doc_ids, encoded

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = step = TaskContext.get().partitionId() << 36
        for doc_ids, encoded in blocks(batches):
            windows = pack([len(ids) // 4 for ids in encoded], tiers)
            rows, steps = [], balance_steps(windows)
            for (tier, pieces), own_step in zip(windows, steps):
                offset = 0
                for doc, start, length in pieces:
                    ids = encoded[doc]
                    rows.append((doc_ids[doc], start, length, ids[4 * start:4 * (start + length)],
                                 len(ids) // 4, sequence, offset, tier, step + own_step))
                    offset += length
                sequence += 1
            step += max(steps) + 1
            frame = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECE_SCHEMA.split(", ")])
            yield frame.astype({"doc_id": "Int64"})
    return packed


def pack_documents(docs: DataFrame, id_col: str, text_col: str, tokenizer_file: str,
                   tiers: Sequence[int] = TIERS) -> DataFrame:
    """Every token of every document, once, as pieces of training sequences.

    A document is its text's token ids and a final id 0; a null text is empty, so that only
    the 0 remains.  ``start`` counts the document's ids before the piece, ``offset`` the
    sequence's; ``ids`` holds little-endian 32-bit ids.  Repeated rows are packed each for
    itself, null ids stay null, and an empty table gives no pieces.
    """
    return docs.select(column(id_col).cast("long").alias("id"), text_of(text_col).alias("text")) \
        .mapInPandas(_pack_partition(tokenizer_file, tuple(tiers)), PIECE_SCHEMA)
