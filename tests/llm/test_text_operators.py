"""Personal data, fill-in-the-middle forms and collocations against brute force.

All texts, people and numbers are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyml.llm import fill_in_middle as fim
from tallyml.llm import personal_data, phrases, queries

CARD = "4539 1488 0343 6467"
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """Matches of the four patterns that pass their check."""
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            doubled = [int(d) if i % 2 == 0 else int(d) * 2 for i, d in enumerate(reversed(digits))]
            checks = {
                "email": True,
                "ip": all(int(part) <= 255 for part in match[0].split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0,
                "phone": 8 <= len(digits) <= 15,
            }
            if checks[kind]:
                yield kind, *match.span()


def test_plain_personal_data_equals_the_patterns():
    rng = random.Random(4)
    parts = ["a", "b.c", "@", ".", " ", "-", "+", "(", "1", "255", "256", "0017", "é", "\n", CARD, "ann@x.org", "1.2.3.4"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert list(personal_data.find_plain(text)) == list(plain_spans(text)), text


@pytest.mark.parametrize("kind,text", [
    ("email", "write to |ann dot lee [at] mail-box [dot] example (dot) org| today"),
    ("email", "or |ann at example dot org|."),
    ("email", "|ann＠example．org|"),
    ("email", "x |a​nn@exam­ple.o​rg| y"),
    ("phone", "call |plus one five five five 0 1 2 3 four five six| now"),
    ("phone", "|+٩٦٦ 555 01 23| é"),
    ("card", "|four 5 3 nine 1488 0343 6467|"),
    ("card", "no |４539 1488 0343 6467|"),
    ("ip", "é |ten|".replace("ten", "one dot 2 dot three dot 44")),
])
def test_disguised_personal_data_is_found_in_place(kind, text):
    before, inside, _ = text.split("|")
    found = personal_data.find_personal_data(text.replace("|", ""), personal_data.Disguises())
    assert found == [(kind, len(before), len(before) + len(inside), True)]


def test_prose_is_no_personal_data():
    text = ("Look at www.example.org or at the dot on page two, four or six. Meet me at noon. "
            "Version 2.0 of 1999, rooms one to five; x² + y² at 3 dot 5. Ça coûte vingt-cinq €.")
    assert personal_data.find_personal_data(text, personal_data.Disguises()) == []


def test_long_runs_are_scanned_in_one_pass():
    for text in (" " * 10**5, "1" * 10**5, "a" * 10**5, "a@" * 10**5, "1." * 10**5, "at " * 10**5):
        assert all(end <= len(text) for _, _, end, _ in
                   personal_data.find_personal_data(text + "é", personal_data.Disguises()))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A documents table with nulls, empty and marked texts, repeated rows and odd line ends."""
    rng = random.Random(8)
    lines = ["the cat sat\n", "On the mat, the cat sat\n", "\n", "\r\n", "é ü\x0b the\tcat", "end. The cat"]
    rows = [(0, None, None), (1, "", "en"), (2, "has <S> in it\nand more", "en"), (3, "\n", "fr"), (4, "one", "fr"),
            (5, f"ann@example.org pays {CARD} from 10.0.0.1 or +1 (555) 010-2030\n" * 3, None)]
    rows += [(i, "".join(rng.choices(lines, k=rng.randint(1, 12))), rng.choice([None, "en", "fr"])) for i in range(6, 90)]
    rows += rows[-2:]
    path = tmp_path_factory.mktemp("texts")
    crowded = ["form", "output", "found", "chunk", "n", "word", "phrase"]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").select(
        "*", *[F.lit("x").alias(c) for c in crowded]).repartition(3).write.parquet(f"{path}/documents.parquet")
    return str(path), rows


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_middles_move_and_come_back(spark, folder):
    path, rows = folder
    found = defaultdict(set)
    for r in queries.middles_moved(spark, path).collect():
        found[r.doc_id].add(tuple(r)[1:])
    forms = set()
    for doc_id, text, _ in rows:
        text = text or ""
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        draws = [int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
        low, high = sorted(d % (len(units) + 1) for d in draws[:2])
        first, middle, last = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
        if not text or "<S>" in text:
            expected = "plain", None, None, sha(text)
        elif draws[3] % 100 < 50:
            expected = "spm", len(first), len(middle), sha(f"<S>{last}<P>{first}<M>{middle}")
        else:
            expected = "psm", len(first), len(middle), sha(f"<P>{first}<S>{last}<M>{middle}")
        assert found[doc_id] == {(len(units), *expected, sha(text))}
        forms.add(expected[0])
    assert forms == {"plain", "psm", "spm"}


def test_share_of_moved_middles_is_a_parameter(spark, folder):
    docs = spark.range(2000).select("id", F.lit("a\nb\nc").alias("text"))
    counts = Counter(r.form for r in fim.fill_in_middle(docs, "id", "text", fim.Rates(30, 100)).collect())
    assert set(counts) == {"plain", "spm"} and 500 < counts["spm"] < 700
    with pytest.raises(ValueError):
        fim.fill_in_middle(docs.withColumnRenamed("id", "Form"), "Form", "text")


def test_personal_data_query_counts_plain_spans(spark, folder):
    path, rows = folder
    found = {r.doc_id: r for r in queries.document_personal_data(spark, path).collect()}
    assert len(found) == len({r[0] for r in rows})
    for doc_id, text, _ in rows:
        spans = list(plain_spans(text or ""))
        row, listed = found[doc_id], ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert tuple(row)[1:5] == tuple(sum(s[0] == k for s in spans) for k in PLAIN)
        assert (row.base_sha256, row.spans) == (sha(listed), listed)
    assert found[5].n_email == found[5].n_card == found[5].n_ip == found[5].n_phone == 3


def all_collocations(rows, min_count, top, held_percent):
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        n = sum(count for phrase, count in found.items() if len(phrase) == 1)
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        held = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and 100 * a >= held_percent * found[p[i:j]]}
        ranked = []
        for phrase in often.keys() - held:
            score, _, head, tail = min((1000 * found[phrase] * n // (found[phrase[:k]] * found[phrase[k:]]), k,
                                        found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
            ranked.append((-score, -found[phrase], " ".join(phrase).encode(), head, tail))
        for rank, (score, a, phrase, head, tail) in enumerate(sorted(ranked)[:top], 1):
            yield lang, rank, phrase.decode(), -a, head, tail, n, -score


@pytest.mark.parametrize("min_count,top,held_percent", [(3, 2000, 100), (20, 5, 60), (10**6, 9, 100)])
def test_collocations_equal_a_full_count(spark, folder, min_count, top, held_percent):
    path, rows = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    got = phrases.top_collocations(docs, "text", "lang", top, held_percent, min_count=min_count)
    assert sorted(map(tuple, got.collect())) == sorted(all_collocations(rows, min_count, top, held_percent))


def test_collocations_of_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet").limit(0)
    assert phrases.top_collocations(docs, "text", "lang").collect() == []


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 3 * 10**13
    row = spark.createDataFrame([(big, big + 7, [big, big], [big, big])], "a long, n long, heads array<long>, tails array<long>")
    assert row.selectExpr(f"{phrases.WEAKEST_CUT} as cut").first().cut.score == 1000 * big * (big + 7) // (big * big)


@pytest.mark.parametrize("size,count", [(40, 200_000), (3000, 50_000), (1, 9), (900, 0)])
def test_tiles_count_every_pair(size, count):
    rng = np.random.default_rng(size)
    left, right = (np.minimum(rng.geometric(0.02, count) - 1, size - 1) for _ in range(2))
    pairs, counts, places = phrases.count_pairs(left, right, size)
    assert dict(zip(pairs.tolist(), counts.tolist())) == Counter((left * size + right).tolist())
    assert (pairs[places] == left * size + right).all() and len(set(pairs.tolist())) == len(pairs)
