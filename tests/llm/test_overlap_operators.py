"""Operators that compare texts, against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from dashgov.llm.decontamination import benchmark_overlaps, without_benchmark_passages
from dashgov.llm.jaccard_join import similar_components, without_near_copies
from dashgov.llm.license_scan import license_report
from dashgov.llm.line_dedup import documents_without_boilerplate, drop_boilerplate_lines, pages_without_boilerplate
from dashgov.llm.repeat_removal import without_repeats
from dashgov.llm.suffix_array import suffix_array

DOCS = "doc_id long, text string"


def prose(random_, n, words=400):
    return " ".join(f"w{random_.randrange(words)}x" for _ in range(n))


def components(texts, k, percent):
    """Sizes and components by comparing every two sets."""
    sets = {}
    for i, t in texts:
        w = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[j:j + k]) for j in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} if w else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and common * 100 >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if v == high else v for i, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_components_equal_brute_force(spark, words, percent):
    r = random.Random(words)
    texts = [(0, None), (1, ""), (2, " \n"), (3, "a B"), (4, "A b"), (5, "a b c"), (6, "b a")]
    for family in range(12):
        base = prose(r, r.choice((12, 40, 150, 700))).split()
        for _ in range(12):  # copies with a few changed words, some too many to be linked directly
            copy = list(base)
            for _ in range(r.randrange(1 + len(copy) // 40)):
                copy[r.randrange(len(copy))] = "new"
            texts.append((len(texts), " ".join(copy)))
    docs = spark.createDataFrame(texts, DOCS).withColumn("component", F.lit("x")).repartition(5)
    found = {x.doc_id: (x.n_shingles, x.component_id) for x in similar_components(docs, words, percent).collect()}
    assert found == components(texts, words, percent)


def test_one_of_each_group_stays(spark):
    text = prose(random.Random(1), 100)
    docs = spark.createDataFrame([(5, text, "a"), (3, text, "b"), (9, text + " end", "c"), (7, None, "d"), (8, None, None)],
                                 "doc_id long, text string, node string")
    assert {(r.doc_id, r.node) for r in without_near_copies(docs).collect()} == {(3, "b"), (7, "d"), (8, None)}
    assert without_near_copies(docs.limit(0)).count() == 0


def test_passages_with_substitutions_are_found(spark):
    r = random.Random(2)
    items = [(1, prose(r, 40)), (2, prose(r, 15)), (3, None), (4, "too short"), (5, prose(r, 600))]
    docs, leaks = [(0, None), (1, ""), (2, prose(r, 3000))], set()
    for item, text in items[:2]:
        for place in range(0, 15, 2):  # one other word at each place
            w = text.split()
            w[place] = "other"
            leaks.add((len(docs), item))
            docs.append((len(docs), f"{prose(r, r.randrange(600))} {' '.join(w).upper()}, {prose(r, 20)}"))
    bench = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(1))
    table = spark.createDataFrame(docs, DOCS).withColumn("item_id", F.lit(1))
    found = benchmark_overlaps(table, bench)
    assert {(x.doc_id, x.item_id) for x in found.collect()} == leaks
    assert {x.doc_id for x in without_benchmark_passages(table, bench).collect()} == {0, 1, 2}
    assert benchmark_overlaps(table, bench.limit(0)).count() == 0


def test_copied_runs_inside_a_benchmark_item_are_found(spark):
    r = random.Random(11)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(6))
    items = [[word() for _ in range(40)] for _ in range(6)]
    docs = []
    for i in range(160):
        item, size = items[i % 6], 8 + i % 13
        at = r.randint(0, 40 - size)
        docs.append((i, [word() for _ in range(r.randint(0, 30))] + item[at:at + size] + [word() for _ in range(r.randint(0, 30))]))

    def longest(a, b):
        return max(next((k for k in range(len(a)) if a[x:x + k + 1] != b[y:y + k + 1] or x + k >= len(a)), len(a))
                   for x in range(len(a)) for y in range(len(b)) if a[x] == b[y])

    table = spark.createDataFrame([(i, " ".join(w)) for i, w in docs], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(x.doc_id, x.item_id) for x in benchmark_overlaps(table, bench).collect()}
    runs = {i: longest(w, items[i % 6]) for i, w in docs}
    assert {(i, i % 6) for i, n in runs.items() if n >= 13} <= found
    assert all(runs[i] >= 10 and item == i % 6 for i, item in found)


def test_suffix_array_equals_sorting():
    import numpy as np
    r = random.Random(3)
    for _ in range(300):
        t = [r.randint(1, r.choice((1, 2, 4))) for _ in range(r.randrange(50))] + [0]
        assert suffix_array(np.array(t), 5).tolist() == sorted(range(len(t)), key=lambda i: t[i:])


def test_repeated_bytes_are_removed(spark):
    r = random.Random(4)
    base = "".join(r.choice("ab é") for _ in range(900))
    texts = [(0, None), (1, ""), (2, "a" * 350), (3, "a" * 99), (4, "a" * 100)]
    for i in range(5, 60):
        a, b = r.randrange(700), r.randrange(700)
        texts.append((i, base[a:a + r.randrange(40, 250)] + r.choice(("", "|")) + base[b:b + 110]))
    seen, wanted = set(), {}
    for i, t in texts:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(data[p:p + 100])
        kept = bytes(x for x, g in zip(data, gone, strict=True) if not g)
        wanted[i] = (len(data), len(data) - len(kept), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    docs = spark.createDataFrame(texts, DOCS).withColumn("start", F.lit(1)).repartition(4)
    found = {x.doc_id: (x.n_bytes, x.n_removed, x.n_spans, hashlib.sha256(x.kept).hexdigest())
             for x in without_repeats(docs).collect()}
    assert found == wanted
    assert without_repeats(docs.limit(0)).count() == 0


def test_boilerplate_is_relative_to_the_site(spark):
    pages = [(i, f"Menu \nown {i}\n\nrare" if i < 6 else f"Menu\nown {i}", "small" if i < 10 else "large") for i in range(10)]
    pages += [(i, f"own {i}" + "\nMenu" * (i < 16), "large") for i in range(10, 200)] + [(200, None, "small"), (201, "x", None)]
    docs = spark.createDataFrame(pages, "doc_id long, text string, source string").withColumn("keys", F.lit("k"))
    rows = {r.doc_id: r for r in drop_boilerplate_lines(docs, removed="n").collect()}
    assert len(rows) == 202 and rows[0].text == "own 0\n" and rows[0].n == 2 and rows[0]["keys"] == "k"
    assert rows[12].text == "own 12\nMenu" and rows[12].n == 0
    assert rows[200].text is None and rows[201].text == "x"


def test_license_phrases_and_statements(spark):
    texts = {0: None, 1: "", 2: "CC-BY or cc by, not ccby", 3: "the GNU General\nPublic License", 4: "general license public",
             5: "All rights reserved. all rights reserved", 6: "Released under the MIT License.",
             7: "x Permission is hereby granted, at no cost, free of charge, to any person obtaining a copy of this software"}
    docs = spark.createDataFrame(list(texts.items()), DOCS).withColumn("label", F.lit("x"))
    found = {r.doc_id: tuple(r)[1:7] for r in license_report(docs).collect()}
    assert found == {
        0: (0, 0, None, None, "", ""), 1: (0, 0, None, None, "", ""), 2: (7, 2, 0, 3, "cc-by", "cc-by"),
        3: (5, 1, 2, 2, "gpl", "gpl"), 4: (3, 0, None, None, "", ""), 5: (6, 2, 0, 3, "reserved", "reserved"),
        6: (5, 0, None, None, "", "mit"), 7: (20, 0, None, None, "", "mit-text")}


def test_sibling_licenses_are_told_apart(spark):
    gnu = "This work is licensed under the GNU {}General Public License, version {}."
    texts = {"gpl-2.0": gnu.format("", 2), "gpl-3.0": gnu.format("", 3), "lgpl-2.1": gnu.format("Lesser ", 2.1),
             "lgpl-3.0": gnu.format("Lesser ", 3), "agpl-3.0": gnu.format("Affero ", 3), "": gnu.format("", 1),
             "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.", "cc-by-nc-sa-4.0": "Licensed under CC BY-NC-SA 4.0"}
    docs = spark.createDataFrame(list(enumerate(texts.values())), DOCS)
    found = {r.doc_id: set(r.labels.split(",")) - {"gpl", "cc-by"} for r in license_report(docs).collect()}
    assert found == {i: {label} - {""} for i, label in enumerate(texts)}


def test_boilerplate_goes_from_every_source_and_host(spark, tmp_path):
    # 3 % of one source's documents and 12 % of the other's have the footer; 0.5 % have an ordinary short line.
    docs = [(i, f"own {i}" + "\nFooter" * (i % 100 < (3, 12)[i // 2000]) + "\nAnd." * (i % 200 == 50), f"s{i // 2000}")
            for i in range(4000)]
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    texts = [r.text for r in documents_without_boilerplate(spark, str(tmp_path)).collect()]
    assert len(texts) == 4000 and not any("Footer" in t for t in texts) and sum("And." in t for t in texts) == 20
    html = "<html><style>p{}</style><body><p>own <b>%d</b></p><footer>Menu</footer></body></html>"
    pages = [(i, f"http://{'A.example:80' if i < 9 else f'b{i}.example'}/{i}", html % i) for i in range(12)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: (r.host, r.text) for r in pages_without_boilerplate(spark, str(tmp_path)).collect()}
    assert found[0] == ("a.example", "own 0") and found[9] == ("b9.example", "own 9\nMenu") and len(found) == 12
