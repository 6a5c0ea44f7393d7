"""Fill-in-the-middle forms against plain Python on small rows."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from ridecohort.llm.infilling import fill_in_middle, restored

SCHEMA = "doc_id long, text string, output string"


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or three % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if four % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_forms_equal_plain_python_and_restore_every_text(spark):
    # Texts made up for the test: characters of one to four bytes, marks and halves of marks, odd rows.
    rng = random.Random(3)
    pieces = ["a", "Z ", "\n", "é", "Ж", "€", "漢", "\U0001f600", "<", "<P", "S>", "\x00"]
    texts = ["".join(rng.choices(pieces, k=rng.choice([1, 2, 3, 20, 300]))) for _ in range(400)]
    texts += [None, "", "a <P> b", "<M>", "x" * 3_000_000 + "€" * 100_000, "same", "same"]
    rows = [(i, text, "clashing") for i, text in enumerate(texts)] + [(None, "no id €", None), (3, texts[3], None)]
    found = fill_in_middle(spark.createDataFrame(rows, SCHEMA)).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert sorted(map(str, ((r.doc_id, *r[1:6]) for r in found))) == sorted(str((i, *expected(i, text))) for i, text, _ in rows)
    assert sorted(r.back for r in found) == sorted(text or "" for _, text, _ in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_an_empty_table_gives_an_empty_result(spark):
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0
