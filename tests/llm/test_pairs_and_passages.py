"""Near duplicates, repeated passages, decontamination and packing against plain Python on small rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest

from ridecohort.llm.components import components
from ridecohort.llm.decontamination import benchmark_hits
from ridecohort.llm.near_duplicates import near_duplicates
from ridecohort.llm.packing import TokenIds, pack, pack_documents, plan_sequences
from ridecohort.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(rng: random.Random, count: int, vocabulary: int = 3000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    out = list(words)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**9)}"
    return out


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int | None, str | None]]:
    """Made up for the tests: near copies at every distance, short texts, and odd rows."""
    rng = random.Random(5)
    texts: list[str | None] = []
    for _ in range(12):
        base = words_of(rng, rng.choice([6, 8, 9, 30, 120, 300]))
        texts += [" ".join(edited(rng, base, e)) for e in (0, 0, 0, 1, 1, 2, 3, 4, 6)]
    texts += [None, "", "  \n", "One", "one", "a b", "a b c", "a b c d", "a b c d e", "a b c d e f", "b c d e f"]
    rng.shuffle(texts)
    return list(enumerate(texts)) + [(None, "a b c d e")]


def expected_groups(rows, shingle: int) -> dict[int, int]:
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + shingle]) for k in range(len(w) - shingle + 1)} or ({tuple(w)} if w else set())
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: root(i) for i in sets}


@pytest.mark.parametrize("shingle", [4, 5])
def test_near_duplicates_match_all_pairs(spark, corpus, shingle):
    # other columns may have the names that the result uses
    docs = spark.createDataFrame([(i, t, 7, True) for i, t in corpus], "doc_id long, text string, component_id int, kept boolean")
    found = near_duplicates(docs, shingle).collect()
    assert len(found) == len(corpus)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == expected_groups([x for x in corpus if x[0] is not None], shingle)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found if r.doc_id is not None)
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]


def test_near_duplicates_keep_links_among_copies_around_the_threshold(spark):
    # made up for the test: copies of one text, some altered again, most of them just above or below 0.8
    rng = random.Random(8)
    base = words_of(rng, 150)
    first = [edited(rng, base, rng.randint(0, 9)) for _ in range(120)]
    again = [edited(rng, words, rng.randint(1, 4)) for words in first[:60]]
    rows = list(enumerate(" ".join(w) for w in rng.sample(first + again, 180)))
    groups = expected_groups(rows, 4)
    assert 20 < len(set(groups.values())) < 120
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    assert {r.doc_id: r.component_id for r in found} == groups


def test_near_duplicates_edge_tables(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    twice = spark.createDataFrame([(3, "p q r s t u")] * 2 + [(5, "P q r s T u")], "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id, r.kept) for r in near_duplicates(twice).collect()) == [(3, 3, True), (3, 3, True), (5, 3, False)]
    with pytest.raises(ValueError):
        near_duplicates(twice, similarity=0.5)


def test_components_of_a_long_chain(spark):
    chain = [(i + 1, i) for i in range(1, 40)] + [(100, 101), (101, 100), (200, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 1), 100: 100, 101: 100, 200: 200}


def sentences(rng: random.Random, count: int) -> str:
    return " ".join(" ".join(words_of(rng, rng.randint(5, 9), 10**6)).capitalize() + "." for _ in range(count))


def test_repeated_passages_go_and_offsets_stay(spark):
    """The passages are made up for the test; one stands inside a line, one is its own paragraph."""
    rng = random.Random(1)
    shared, own = sentences(rng, 9), [sentences(rng, 6) for _ in range(6)]
    rows = [
        (1, own[0] + " é " + shared + "\n" + own[1]),
        (2, own[2] + "\n" + shared.upper() + "\n" + own[3]),
        (3, "And so on.\n" + own[4]),
        (4, "And so on.\n" + own[5] + " " + own[5]),
        (5, None),
        (6, ""),
        (None, shared),
    ]
    found = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].text for i in (1, 3, 5, 6, None)] == [t for i, t in rows if i in (1, 3, 5, 6, None)]
    assert shared.upper()[60:] not in found[2].text and own[2] in found[2].text and own[3] in found[2].text
    assert found[4].text.count(own[5][:60]) == 1
    for i, text in rows:
        kept, at = "", 0
        for span in found[i].removed:
            kept, at = kept + text[at : span.start], span.end
        assert text is None or kept + text[at:] == found[i].text


def test_every_word_of_a_repeated_run_goes(spark):
    """Made up for the test: shared runs that begin and end inside sentences, with other punctuation and line breaks."""
    rng = random.Random(4)
    runs = [words_of(rng, n, 10**6) for n in (19, 20, 21, 57, 57, 90)]
    texts = []
    for i in range(24):
        parts = [words_of(rng, 30, 10**6), runs[i % 6], words_of(rng, 30, 10**6), runs[i // 4], words_of(rng, 3, 10**6)]
        texts.append("".join(w + rng.choice([" ", " ", ", ", ". ", "\n"]) for part in parts for w in part))
    texts.append("la " * 100)
    found = remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    seen: dict[tuple[bytes, ...], tuple[int, int]] = {}
    for r in sorted(found, key=lambda r: r.doc_id):
        words = WORD.findall(texts[r.doc_id].encode())
        gone = set()
        for k in range(len(words) - 19):
            doc_id, at = seen.setdefault(tuple(words[k : k + 20]), (r.doc_id, k))
            if (doc_id, at) != (r.doc_id, k):
                gone.update(range(max(k, at + 20) if doc_id == r.doc_id else k, k + 20))
        assert WORD.findall(r.text.encode()) == [w for k, w in enumerate(words) if k not in gone]
    assert next(r.text for r in found if r.doc_id == 24) == "la " * 20


def test_repeated_passages_pass_other_columns_on(spark):
    docs = spark.createDataFrame([(1, "x", "a", 2)], "doc_id long, removed string, text string, digest int")
    assert remove_repeated_passages(docs).columns == ["doc_id", "text", "digest", "removed"]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def expected_hits(text, items):
    words = WORD.findall((text or "").encode().lower())
    hit, names = set(), set()
    for name, item in items:
        own = WORD.findall((item or "").encode().lower())
        size = min(len(own), 10)
        spans = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own and name is not None else set()
        for k in range(len(words) - size + 1):
            if tuple(words[k : k + size]) in spans:
                hit.update(range(k, k + size))
                names.add(str(name))
    return len(words), hit, sorted(names)


@pytest.mark.parametrize("block", [20_000, 3])
def test_benchmark_hits_match_every_window(spark, monkeypatch, block):
    monkeypatch.setattr("ridecohort.llm.decontamination.BLOCK_ITEMS", block)
    rng = random.Random(2)
    items = [(i, " ".join(words_of(rng, n, 50))) for i, n in enumerate([3, 9, 10, 11, 25, 40, 60])] + [(7, None), (8, "…"), (None, "w1"), (4, "w1 w2")]
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, "w1"), (2, "w1"), (3, "w1, W2! x")]
    for i in range(4, 40):
        words = words_of(rng, 30, 50)
        item = (rng.choice(items)[1] or "").split()
        at = rng.randrange(len(item) or 1)
        rows.append((i, ", ".join(words[:15] + item[at : at + rng.randint(5, 30)] + words[15:]).upper()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        hit = {k for run in r.hits for k in range(run.first, run.end)}
        assert (r.n_words, hit, list(r["items"])) == expected_hits(texts[r.doc_id], items)
    assert benchmark_hits(docs, spark.createDataFrame([], "item_id long, text string")).filter("size(items) > 0").count() == 0


@pytest.mark.parametrize("lengths", [[], [1], [64] * 5, [33] * 7 + [31] * 7 + [3] * 20, [5] * 100, list(range(1, 65)) * 3])
def test_plan_places_every_piece(lengths):
    counts = {n: lengths.count(n) for n in set(lengths)}
    plan = plan_sequences(counts, 64)
    placed = sorted(n for times, inside in plan for n in inside * times)
    assert placed == sorted(lengths)
    assert all(sum(inside) <= 64 and times > 0 for times, inside in plan)
    assert sum(times for times, _ in plan) <= 1.1 * sum(lengths) / 64 + 1


def test_packed_documents_hold_the_tokenizer_ids(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(3)
    odd = [None, "", " ", "  two  spaces \n and\ttabs ", "it's fine ", "a\0b c", "don't 'stop' 12 3.5 é", "x" * 300, "a <|endoftext|>b <|endoftext|>"]
    rows = list(enumerate(odd + [" ".join(words_of(rng, rng.randint(1, 90))) for _ in range(60)])) + [(None, "null id"), (5, "a\0b c")]
    found = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), path, 64).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for i, text in {x for x in rows if x[0] not in (None, 5)}:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for piece in found[found.doc_id == i].sort_values("piece").itertuples():
            assert (piece.start, piece.ids_crc32) == (at, zlib.crc32(ids[at : at + piece.length].tobytes()))
            assert piece.length == 64 or piece.piece == 0
            at += piece.length
        assert at == len(ids)
    for _, inside in found.sort_values("offset").groupby("sequence_id"):
        assert list(inside.offset) == [0, *inside.length.cumsum()][:-1] and inside.length.sum() <= 64
    assert pack(spark.createDataFrame([], "doc_id long, piece int, length long")).count() == 0


def test_new_words_share_calls_of_the_tokenizer():
    ids = TokenIds(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(4)
    pieces = ["a", "b'", "'s", " ", " ", "  ", "\n", "\t", "\x1c", "\u0120", "9", "é", "<|endoftext|>", "\0"]
    texts = ["".join(rng.choices(pieces, k=30)) for _ in range(300)] + [" ".join(words_of(rng, 2000))]
    tokenizer, given = ids.tokenizer, []

    class Counting:
        def encode_batch_fast(self, parts, **options):
            given.extend(parts)
            return tokenizer.encode_batch_fast(parts, **options)

    ids.tokenizer = Counting()
    for text, found in zip(texts, ids.encode(texts)):
        assert np.frombuffer(found, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(given) < len(ids.known) / 2


def test_copies_of_whole_texts_keep_nothing_but_what_stands_before_the_first_word(spark):
    # Made up for the test: long and short copies, several null texts, and columns named like the operator's own.
    long, short = " ".join(f"w{i}" for i in range(30)), " ".join(f"w{i}" for i in range(19))
    rows = [(1, "- " + long + "."), (2, "- " + long + "."), (3, "- " + long + "."), (4, None), (5, None), (6, short), (7, short), (2, "- " + long + "."), (8, "")]
    found = remove_repeated_passages(spark.createDataFrame([(*r, "mine", 5) for r in rows], "doc_id long, text string, ranked_id string, word int"))
    size = len(long) + 3
    expected = {1: ("- " + long + ".", []), 2: ("- ", [(2, size)]), 3: ("- ", [(2, size)]), 4: (None, []), 5: (None, []), 6: (short, []), 7: (short, []), 8: ("", [])}
    result = found.collect()
    assert len(result) == len(rows) and {r.ranked_id for r in result} == {"mine"}
    for r in result:
        assert (r.text, [tuple(x) for x in r.removed]) == expected[r.doc_id]
