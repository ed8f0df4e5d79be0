"""Operators that judge or cut whole texts, against plain-Python readings of the same rules."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from demandcast.llm import decontamination, licenses, quality, repeats, similarity_join
from demandcast.llm.extraction import main_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_chars long, extra string"
PASSAGE = " ".join(f"word{n} runs over hill{n * 7 % 31}" for n in range(30))
# Made up: nulls, blanks, repeats, ties, near copies and text beyond ASCII.
TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "one",
    "one two three four",
    PASSAGE,
    PASSAGE,
    PASSAGE.upper(),
    PASSAGE + " and a new end",
    "Start. " + PASSAGE + " " + PASSAGE,
    PASSAGE.replace("word3 ", "other "),
    "a b c d e f g h i",
    "a b c d e f g h i j",
    "ab " * 400,
    "é" * 300,
    "Home | News | About | Shop\n" * 30,
    "Released under the MIT License.\nÜber cc by-nc 4.0, Apache License, Version 2.0.",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, "a", None, "x") for n, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs):
    sets = {n: shingle_set(text) for n, text in enumerate(TEXTS)}
    group = {n: n for n in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {n: new if g == old else g for n, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.near_duplicates(docs).collect()}
    assert found == {n: (len(sets[n]), group[n]) for n in sets}


def test_one_document_of_each_group_stays(docs):
    kept = similarity_join.one_of_each(docs)
    assert kept.columns == docs.columns
    assert {3, 6} <= {r.doc_id for r in kept.collect()} and not {4, 7, 8} & {r.doc_id for r in kept.collect()}


def test_longer_lists_move_the_boundary_between_small_and_large_sets(spark):
    def boundary(texts):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        known = spark.sparkContext.broadcast(similarity_join.frequent_shingles(docs))
        return similarity_join.largest_small(similarity_join.scan_costs(similarity_join.set_summaries(docs), known))

    own = [" ".join(f"{n}x{k}" for k in range(5 + n % 10)) for n in range(3000)]
    # Ten-word texts that differ in their last word only, so that lists hold nearly all of them.
    shared = [f"one two three four five six seven eight nine {n}" for n in range(3000)]
    assert boundary(own) < boundary(shared) <= similarity_join.LARGEST_TRIED


def test_crowded_lists_are_told_apart_like_others(spark):
    # One key with a third of all entries, two keys with the same members, keys of one document.
    rows = [(7, n) for n in range(3000)] + [(8, 1), (8, 2), (9, 1), (9, 2)] + [(100 + n, n) for n in range(6000)]
    keys = spark.createDataFrame(rows, "key long, doc_id long")
    lists = similarity_join.shared_lists(keys).collect()
    assert sorted(Counter((r.members, r.group) for r in lists).values()) == [2, 3000]
    assert Counter(r.members for r in lists) == {3000: 3000, 2: 2}


def test_repeated_passages_match_byte_by_byte_search(docs):
    seen, expected = set(), {}
    for n, text in enumerate(TEXTS):
        data = (text or "").encode()
        cut = bytearray(len(data))
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                cut[at : at + 100] = b"\1" * 100
            seen.add(window)
        spans = len(re.findall(b"\1+", bytes(cut)))
        expected[n] = (len(data), sum(cut), spans, bytes(c for c, gone in zip(data, cut) if not gone))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    assert found == expected


def test_passage_in_most_documents_is_cut_once_known(spark):
    # Made up: one passage between different words in every document, over several tasks and in no order of ids.
    texts = {n: f"{n * 7919} begins {PASSAGE[:400]} ends {n * 104729}" for n in range(400)}
    rows = [(n, texts[n]) for n in sorted(texts, key=lambda n: n * 37 % 101)]
    found = {r.doc_id: bytes(r.kept).decode() for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()}
    seen = set()
    for n, text in texts.items():
        windows = [text[at : at + 100] for at in range(len(text) - 99)]
        gone = {at + k for at, window in enumerate(windows) if window in seen for k in range(100)}
        seen.update(windows)
        assert found[n] == "".join(c for at, c in enumerate(text) if at not in gone)


def test_quality_measures_match_plain_counts(docs):
    for row in quality.clean_lines(docs).collect():
        text = TEXTS[row.doc_id] or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[n : n + 3]) for n in range(len(words) - 2))
        covered = {n + k for n in range(len(words) - 2) if windows[tuple(words[n : n + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        got = row.quality
        assert (got.n_words, got.word_chars, got.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert got.n_dup_lines == len(lines) - len(set(lines))
        assert got.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
    kept = {r.doc_id: r.text for r in quality.clean_documents(docs).collect()}
    assert kept[6] == PASSAGE and 16 not in kept and 0 not in kept


def test_license_places_and_labels(docs):
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    notice = found[17]
    assert (notice.n_base, notice.first_word, notice.base_labels) == (3, 1, "apache-2,cc-by-nc,mit")
    assert found[0].n_words == 0 and found[0].labels == "" and found[0].first_word is None and len(found) == len(TEXTS)


def test_benchmark_items_are_found_and_clean_documents_stay(spark, docs):
    items = spark.createDataFrame([(1, PASSAGE[:200]), (2, None), (3, "nothing like it stands in any of these texts")], "item_id long, text string")
    leaks = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()}
    assert leaks == {(n, 1) for n in (6, 7, 8, 9, 10)} | {(n, i) for n, i in leaks if n == 11}
    left = decontamination.without_leaks(docs, items)
    assert left.columns == docs.columns or set(left.columns) == set(docs.columns)
    assert not {r.doc_id for r in left.collect()} & {6, 7, 8, 9, 10}


def test_notices_wrapped_over_lines_are_found(spark):
    # Made up: documents with the usual wording of each licence, the second time as a comment in source code.
    notices = {
        "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software.""",
        "bsd": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are
met:""",
        "gpl": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    }
    texts = [(label, f"Title\n\n{notice}\n\nMore text") for label, notice in notices.items()]
    texts += [(label, "/*\r\n * " + text.replace("\n", "\r\n * ") + "\r\n */") for label, text in texts]
    # Words of one notice in separate paragraphs are no notice.
    texts.append(("", notices["bsd"].replace("\n", "\n\n")))
    rows = spark.createDataFrame([(n, text) for n, (_, text) in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(rows).collect()} == {n: label for n, (label, _) in enumerate(texts)}


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Released under the Apache License.", ""),
        ("Released under the BSD license.", "bsd"),
        ("Licensed under CC BY 4.0.", "cc-by"),
        ("Licensed under CC BY-NC-SA 4.0.", "cc-by-nc,cc-by-nc-sa"),
        ("Licensed under a Creative Commons Attribution-NonCommercial license.", "cc-by-nc"),
        ("Licensed under a Creative Commons Attribution-Non Commercial license.", ""),
        ("Licensed under a Creative Commons Attribution license.", "cc-by"),
        ("Licensed under the GNU Lesser General Public License version 3.", "lgpl"),
        ("Licensed under the GNU Affero General Public License version 3.", "agpl"),
        ("Licensed under the GNU General Public License version 3.", "gpl"),
        ("Licensed under the Mozilla license version 2.0.", "mpl-2"),
        ("Licensed under the Apache License, Version 2.0.", "apache-2"),
        ("The music license was released under pressure.", ""),
    ],
)
def test_sister_licences_are_told_apart(spark, text, labels):
    docs = spark.createDataFrame([(1, f"Some text. {text} More text.")], "doc_id long, text string")
    assert licenses.scan_licenses(docs).first().labels == labels


def test_repeated_rows_and_missing_ids(spark):
    # Made up: a row that occurs twice, one id with two texts, and rows without an id.
    rows = [(5, PASSAGE), (5, PASSAGE), (7, "some other words of its own here"), (7, PASSAGE + " more"), (None, PASSAGE), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("quality", F.lit(1))
    size = len(PASSAGE.encode())
    cut = sorted((r.doc_id or 99, r.n_bytes, r.n_removed) for r in repeats.remove_repeats(docs).collect())
    assert cut == [(5, size, 0), (5, size, size), (7, 32, 0), (7, size + 5, size), (99, 1, 0), (99, size, size)]
    found = sorted((r.doc_id or 99, r.component_id or 99) for r in similarity_join.near_duplicates(docs).collect())
    assert found == [(5, 5), (5, 5), (7, 5), (7, 7), (99, 5), (99, 99)]
    kept = similarity_join.one_of_each(docs).collect()
    assert sorted((r.doc_id or 99, r.text) for r in kept) == [(5, PASSAGE), (7, rows[2][1]), (99, "x")]
    benchmark = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    clean = decontamination.without_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id or 99, r.text) for r in clean) == [(7, rows[2][1]), (99, "x")]
    assert quality.clean_documents(docs).columns == docs.columns
    assert quality.clean_lines(docs).columns == docs.columns


def test_reworded_items_match_comparison_of_every_passage(spark):
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    pieces = lambda text: Counter(tuple(text[k : k + 5]) for k in range(max(1, len(text) - 4)))
    items = {n: words(length) for n, length in enumerate([1, 4, 5, 12, 20, 59, 59, 100, 100, 200, 200])}
    items[11] = words(6) * 5
    texts = {}
    for n, item in items.items():
        # One phrase in the middle reworded, from none of the item to about a fifth; some texts begin or end inside it.
        for edited in {0, 1, len(item) // 30, len(item) // 17, len(item) // 12, len(item) // 5}:
            at = (len(item) - edited) // 2
            passage = item[:at] + words(edited) + item[at + edited :]
            texts[len(texts)] = words(30) + passage + words(30)
            texts[len(texts)] = passage[len(item) // 10 :] + words(9)
            texts[len(texts)] = words(9) + passage[: len(item) - len(item) // 10]
    expected = {}
    for (d, text), (i, item) in product(texts.items(), items.items()):
        own = pieces(item)
        if len(item) >= 5 and (own & pieces(text)).total() < 0.8 * own.total():
            continue  # No part of the text can share more than all of it does.
        for at in range(1 - len(item), len(text)):
            passage = pieces(text[max(0, at) : at + len(item)])
            score = (own & passage).total() / (own | passage).total()
            if score >= 0.8 and score > expected.get((d, i), (0, 0))[1]:
                expected[d, i] = (max(0, at), score)
    docs = spark.createDataFrame([(d, " ".join(text)) for d, text in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, r.similarity) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == expected


@pytest.mark.parametrize(
    "run", [similarity_join.near_duplicates, repeats.remove_repeats, quality.clean_lines, licenses.scan_licenses]
)
def test_empty_tables_give_empty_results(run, no_docs):
    assert run(no_docs).count() == 0


def test_main_text_keeps_the_article_only():
    # Made up: unclosed tags, furniture inside and outside the article, a tag inside a script.
    page = """<title>t</title><script>var a="</p><p>no</p>";</script><nav><a>Home</a></nav><div class="ad">Buy</div>
        <article><h1>Head &amp; line</h1><p>First   <b>bold</b><br>part.<p>Second.<form>Mail</form>
        <div class="comments"><p>A reader says something rather long about all of this, again and again.</p></div>
        </article><footer>&copy; us</footer>"""
    assert main_text(page) == "Head & line\nFirst bold part.\nSecond."
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""


def test_main_text_keeps_short_sections_beside_a_long_one():
    # Made up: a page without an article element.
    long = "".join(f"<p>Paragraph {n} of the long section says quite a lot about its subject, at some length.</p>" for n in range(20))
    page = f"""<body><nav><a>Home</a></nav><div><h1>Headline</h1><div><h2>Long</h2>{long}</div>
        <div><h2>Short</h2><p>A brief remark.</p></div></div><footer>us</footer></body>"""
    lines = main_text(page).split("\n")
    assert lines[:2] == ["Headline", "Long"] and lines[-2:] == ["Short", "A brief remark."] and len(lines) == 24
