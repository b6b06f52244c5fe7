"""The training-data operators against brute force, on small rows made up for the tests."""

import io
import json
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyml.llm import (
    hash_ring, jaccard, line_dedup, neighbours, packing, quality, queries, secrets, source_mix, stages,
    suffix_dedup, warc,
)
from tallyml.operators import joins

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, keep int"


@pytest.fixture(scope="module")
def texts():
    """Invented word salad with copies, near copies, shared lines, odd characters and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgéß", k=rng.randint(1, 7))) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choice(words) + ("\n" if rng.random() < 0.08 else "") for _ in range(n))

    base = prose(400)
    rows = [None, "", " \n\t ", "one", "one  two", "aaaa " * 200, "x" * 3000, base, base, base.upper()]
    for _ in range(8):
        changed = base.split(" ")
        changed[rng.randrange(len(changed))] = "changed"
        rows.append(" ".join(changed))
    rows += [prose(60) + "\n" + base[200:900] + "\n" + prose(60) for _ in range(8)]
    return rows + [prose(rng.choice([5, 80, 300])) for _ in range(30)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, None if i % 7 == 0 else f"s{i % 3}", None if t is None else len(t), "x", i)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_secret_spans_equal_plain_regular_expressions():
    # every credential here is made up for the test
    body = "Ab1" * 10
    good = "ghp_" + body + secrets.crc_suffix(body)
    bad = "ghp_" + body + "000000"
    text = (f"İ api_key: 'abcdefgh12' token=ab password = secret=longenough1 AKIA{'Q7' * 8} "
            f"{'0a' * 20} bead {'f' * 31} {good} {bad} SeCrEt:\"{'x' * 9}\"")
    found = secrets.find_spans(text, secrets.keyword_automaton())
    assign = re.compile(secrets.ASSIGN.pattern)
    expected = [(m.start(), m.end(), "assign") for m in assign.finditer(text) if len(m[1]) >= 8]
    expected += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text)]
    expected += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    assert [s for s in found if s[2] in ("assign", "access", "hex")] == sorted(expected)
    assert [text[a:b] for a, b, kind in found if kind == "github"] == [good]


def test_secret_scan_keeps_odd_rows(docs, texts):
    assert secrets.scan_secrets(docs, "doc_id", "text").count() == len(texts)


def test_neighbours_find_nine_tenths_of_the_true_ones(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(900, 16)).astype("float32")
    data[50:60] = data[0]  # copies: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [math.nan] * 16), (2003, [None] * 16), (2004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in neighbours.nearest(table, "vec_id", "embedding", F.col("id") % 20 == 0).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    hits = 0
    for query, listed in found.items():
        distance = np.sqrt(((data.astype("float64") - data[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        true = np.lexsort((np.arange(len(data)), distance))[:10].tolist()
        hits += len(set(true) & {v for _, v, _ in listed})
        assert all(abs(s - distance[v]) < 1e-12 for _, v, s in listed)
    assert [v for _, v, _ in sorted(found[0])] == list(range(50, 60))
    assert len(found) == 45 and hits >= 0.9 * 450
    assert neighbours.nearest(table.limit(0), "vec_id", "embedding", F.lit(True)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a", "one"), (2, None, None), (3, "http://b\r\nX: y", "one"), (4, "", ""),
             (5, "u", "é" * 400_000), (6, "u", "\r\n\r\nWARC/1.1\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    listed = warc.write_archives(table, str(tmp_path))
    read = {r.page_id: r for r in warc.read_archives(listed, str(tmp_path)).collect()}
    assert {i: r.refers_to for i, r in read.items() if r.refers_to} == {3: 1, 4: 2}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert read[page_id].payload_bytes == len(data)
        assert read[page_id].payload_digest == warc.payload_digest(data)
        if read[page_id].record_type == "response":
            assert read[page_id].payload == data


def test_damaged_archive_is_refused():
    record = warc.record_bytes(1, "u", b"payload" * 99, None)
    assert len(list(warc.read_records(io.BytesIO(record * 3)))) == 3
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(record[:-20])))


def test_packing_holds_every_token_once(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, "doc_id", "text", path).collect():
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length, r.tier))
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert b"".join(p for _, p in sorted(pieces[i])) == np.array(ids, "<u4").tobytes()
    short = 0
    for listed in sequences.values():
        ends = 0
        for offset, length, _ in sorted(listed):
            assert offset == ends
            ends += length
        short += ends != listed[0][2]
        assert ends <= 1024
    assert short <= 3  # one window per task


@pytest.mark.parametrize("part_entries", [4000, 4])
def test_repeated_strings_are_removed(docs, texts, monkeypatch, part_entries):
    monkeypatch.setattr(suffix_dedup, "PART_ENTRIES", part_entries)
    length = 100
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + length] for b in data for i in range(len(b) - length + 1))
    got = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs, "doc_id", "text", length).collect()}
    for i, b in enumerate(data):
        gone = np.zeros(len(b), bool)
        for at in range(len(b) - length + 1):
            if seen[b[at:at + length]] > 1:
                gone[at:at + length] = True
        assert bytes(got[i].kept) == np.frombuffer(b, np.uint8)[~gone].tobytes()
        assert got[i].n_removed == gone.sum()
        assert got[i].n_spans == (np.diff(np.r_[0, gone.astype(int)]) == 1).sum()


def test_merge_of_runs_is_sorted_with_right_prefixes():
    rng = random.Random(1)
    strings = ["".join(rng.choices("ab", k=rng.randint(0, 12))).encode() for _ in range(300)]
    runs = [suffix_dedup._decoded({c: [e[k] for e in coded] for k, c in enumerate(suffix_dedup.RUN_COLUMNS)})
            for coded in (suffix_dedup._front_coded([(s, b"", 0, 0, 0) for s in strings[i::7]]) for i in range(7))]
    merged = list(suffix_dedup.merge_runs(runs))
    assert [m[1] for m in merged] == sorted(strings)
    for a, b in zip(merged, merged[1:]):
        assert b[0] == len(os.path.commonprefix([a[1], b[1]]))


def test_shards_are_even_and_few_rows_move(spark):
    rows = spark.range(5003).withColumnRenamed("id", "key").withColumn("size", F.lit(None).cast("int"))
    four = {r.key: r for r in hash_ring.assign_shards(rows, "key", 4).collect()}
    five = {r.key: r.shard for r in hash_ring.assign_shards(rows, "key", 5).collect()}
    slots = defaultdict(list)
    for r in four.values():
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [1250, 1251, 1251, 1251]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(four[k].shard != five[k] for k in four) < 0.35 * len(four)
    assert hash_ring.assign_shards(rows.limit(0), "key", 4).count() == 0


def test_added_columns_replace_those_of_the_same_name(spark):
    rows = spark.range(50).select("id", *[F.lit("own").alias(c) for c in ("Shard", "slot", "slice", "first_rank")])
    found = hash_ring.assign_shards(rows, "id", 4)
    assert found.columns == ["id", "slice", "first_rank", "shard", "slot", "home_shard"]
    assert Counter(r.shard for r in found.collect()) == {0: 13, 1: 13, 2: 12, 3: 12}
    with pytest.raises(ValueError, match="rename"):
        hash_ring.assign_shards(rows, "slot", 4)
    measured = quality.measure(spark.createDataFrame([(7, "two words")], "N_words int, text string"), "text")
    assert measured.columns == ["text", *quality.MEASURES] and measured.first().n_words == 2


@pytest.mark.parametrize("change", [
    {"normalizer": {"type": "Lowercase"}}, {"pre_tokenizer": {"type": "Whitespace"}}, {"pre_tokenizer": None},
    {"pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}}])
def test_vocabularies_that_split_otherwise_are_refused(tmp_path, change):
    # a made-up vocabulary of one token
    plain = {"normalizer": None, "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False},
             "added_tokens": [], "model": {"vocab": {"a": 0}}}
    (tmp_path / "own.json").write_text(json.dumps(plain | change))
    with pytest.raises(ValueError, match="byte-level"):
        packing.load_encoding(str(tmp_path / "own.json"))


def targets_of(sizes):
    """Shares by weight 1, 2, 3, 1, ... in name order, none above three times its size: step by step."""
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        unit = left / (sum(w for s, w in weight.items() if s not in full) or 1)
        above = {s for s in sizes if s not in full and weight[s] * unit > 3 * sizes[s]}
        if not above:
            return {s: 3.0 * sizes[s] if s in full else weight[s] * unit for s in sizes}
        full |= above


@pytest.mark.parametrize("limit", [100_000, 0])
def test_every_source_meets_its_target(spark, monkeypatch, limit):
    monkeypatch.setattr(source_mix, "BROADCAST_SOURCES", limit)
    rows = [(i, None if i % 5 == 0 else "abcd"[i % 4], i % 11) for i in range(4000)]
    rows += [(9000, "tiny", 7), (9001, "uneven", 900), (9002, "uneven", 3), (9003, "words", 0), (9004, "words", None)]
    table = spark.createDataFrame(rows, "doc_id long, source string, n long")
    mix = source_mix.mix_sources(table, "doc_id", "source", F.col("n")).collect()
    source, sizes, taken = {i: s for i, s, _ in rows}, Counter(), Counter()
    for _, s, n in rows:
        sizes[s] += n or 0
    expected = targets_of(sizes)
    for r in mix:
        words = r.copies * r.size + r.part
        taken[source[r.doc_id]] += words
        assert 0 <= words <= 3 * r.size and 0 <= r.part <= r.size
        assert math.isclose(r.target, expected[source[r.doc_id]]) and r.source_size == sizes[source[r.doc_id]]
    assert len(mix) == len(rows) and all(abs(taken[s] - expected[s]) <= 0.5 for s in expected)
    assert sorted(mix) == sorted(source_mix.mix_sources(table, "doc_id", "source", F.col("n")).collect())


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80), (1, 50)])
def test_similar_groups_equal_all_pairs(docs, texts, width, percent):
    sets = [set(jaccard.shingle_hashes(t or "", width).tolist()) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = sorted(map(tuple, jaccard.similar_groups(docs, "doc_id", "text", width, percent).collect()))
    assert got == [(i, len(s), group[i]) for i, s in enumerate(sets)]


def test_keys_travel_in_few_bytes_and_shared_ones_are_found():
    chance = np.random.default_rng(5)
    ids = np.sort(chance.choice(1_000_000, 2000, replace=False))
    keys = [chance.integers(0, 1 << 47, 100, dtype=np.uint64) for _ in ids]
    for i in range(0, 2000, 10):  # every tenth set has a key of the one before
        keys[i][7] = keys[i - 1][3]
    sets = pd.DataFrame({"id": ids, "keys": [jaccard._packed(k, jaccard.KEY_BYTES) for k in keys]}).sample(frac=1, random_state=1)
    rows = pd.concat(jaccard._deal_keys(16)(iter([sets[:1200], sets[1200:]])))
    sent = sum(len(zlib.compress(k + s, 1)) for k, s in zip(rows["keys"], rows["steps"]))
    assert sent < 10 * 100 * len(ids)  # a key and an id as numbers take 16 bytes
    found = pd.concat([jaccard._shared_keys(b) for _, b in rows.groupby("bucket")])
    holders = defaultdict(list)
    for i, own in zip(ids.tolist(), keys):
        for key in own.tolist():
            holders[key].append(i)
    expected = [(k, i, len(h), min(h)) for k, h in holders.items() if len(h) > 1 for i in h]
    assert len(expected) >= 400
    assert sorted(map(tuple, found.to_numpy().tolist())) == sorted(expected)


def test_few_rows_are_likely_among_a_few_ids(spark):
    rows = spark.range(-5000, 5000).withColumn("id", F.when(F.col("id") != 7, F.col("id")))
    wanted = spark.range(-5000, 5000, 100)
    found = {r.id for r in joins.likely_in(rows, "id", wanted, "likely").where("likely").collect()}
    assert set(range(-5000, 5000, 100)) <= found
    assert len(found) < 110


def test_quality_measures(docs, texts):
    for r in quality.measure(docs, "text").collect():
        text, own = r.text or "", words_of(r.text)
        windows = Counter(tuple(own[i:i + 3]) for i in range(len(own) - 2))
        covered = {i + k for i in range(len(own) - 2) if windows[tuple(own[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if words_of(line)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(covered))


def test_rules_are_tried_in_order_and_only_where_needed(spark):
    rows = spark.range(1000).select("id", F.lit("some text").alias("text"))
    fails = F.raise_error(F.lit("tried too often")).cast("boolean")
    none, most = quality.Rule("none", F.col("id") < 0), quality.Rule("most", F.col("id") >= 5)
    assert [r.name for r in quality.order_rules(rows, [none, most])] == ["most", "none"]
    late = quality.Rule("late", F.when(F.col("id") >= 5, fails).otherwise(F.col("id") == 3))
    assert rows.where(quality.passes([most, late])).select("id").collect() == [(0,), (1,), (2,), (4,)]
    unknown = quality.Rule("unknown", F.lit(None).cast("boolean"))
    assert rows.where(quality.passes([unknown])).count() == rows.where(quality.passes([])).count() == 1000


def test_quality_verdict(spark, tmp_path):
    prose = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    texts = {"good": prose, "short": "too short", "null": None, "repeated": "a few words " * 40, "symbols": prose.replace(" ", " # "),
             "shouting": prose.upper(), "numbers": " ".join(str(10**6 + i) for i in range(60)), "broken": prose.replace("w", "\ufffd")}
    spark.createDataFrame([(i, t) for i, t in enumerate(texts.values())], "doc_id long, text string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    found = {list(texts)[r.doc_id]: r for r in queries.document_quality(spark, str(tmp_path)).collect()}
    assert [name for name, r in found.items() if r.kept] == ["good"]
    assert {name for name, r in found.items() if r.base_failed} == {"short", "null", "repeated"}
    assert found["symbols"].n_symbols == 59 and found["good"].n_symbols == 0


def test_known_lines_are_dropped(docs, texts):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\x0c"))

    first = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    for r in line_dedup.drop_repeated_lines(docs, "doc_id", "text").collect():
        lines = (r.text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == r.doc_id]
        assert tuple(r["__kept"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_stages_keep_columns_and_empty_tables(spark, docs):
    empty = docs.limit(0)
    for stage in (stages.keep_good_documents, stages.drop_known_lines, stages.keep_one_of_each_group,
                  stages.mix_by_source):
        assert stage(spark, docs, "").columns == docs.columns
        assert stage(spark, empty, "").count() == 0


def test_stages_ignore_columns_named_like_their_own(spark, docs):
    few = docs.where("doc_id < 12")
    names = ["id", "n_words", "copies", "component_id", "key", "line", "hash", "keep_it", "source_size"]
    crowded = few.select("*", *[F.lit(None).cast("string").alias(n) for n in names])
    for stage in (stages.keep_good_documents, stages.drop_known_lines, stages.keep_one_of_each_group,
                  stages.mix_by_source):
        plain, found = stage(spark, few, ""), stage(spark, crowded, "")
        assert found.columns == crowded.columns
        assert sorted(found.select("doc_id", "text").collect(), key=str) == sorted(
            plain.select("doc_id", "text").collect(), key=str)
