"""Find licence notices in documents by set-similarity join with templates.

A document's text blocks (sentences, and headings or lists between blank lines)
match a template when they contain at least a given share of its distinct words.
A notice may be wrapped over several lines; its words then stand close
together, while those of a long list may only add up by chance.  Template words are
ordered by how often the whole corpus uses them, rarest first: a block that
meets the threshold must hold one of the first few, so nearly all blocks are
passed over after a look-up.  Blocks that have too few words, or whose first
match comes too late in the template's order to reach the threshold, are
dropped next; the rest are counted exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.words import ALPHANUMERIC, NOT_SPACE, hash_words, split_words, text_slices

# Phrases that name a licence wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


@dataclass(frozen=True)
class Notice:
    """A licence notice: a block need not hold all its words, but those in ``needs`` and none in ``bars``."""

    text: str
    needs: str = ""
    bars: str = ""


def _creative_commons() -> dict[str, tuple[Notice, ...]]:
    """Notices of the licences that combine attribution with further terms, in short and in full."""
    terms = {"nc": "noncommercial", "nd": "noderivatives", "sa": "sharealike"}
    # Terms are also written as two words or with a last letter less.
    spelled = "non commercial noderivs noderivative share derivatives derivs"
    found = {}
    for chosen in ((), ("sa",), ("nc",), ("nc", "sa"), ("nd",), ("nc", "nd")):
        others = [term for term in terms if term not in chosen]
        short, full = " ".join(["by", *chosen]), " ".join(["attribution", *(terms[t] for t in chosen)])
        barred = " ".join([*others, *(terms[t] for t in others), *(() if chosen else (spelled,))])
        found["-".join(["cc-by", *chosen])] = (
            Notice(f"licensed under cc {short} 4 0", f"cc {short}", barred),
            Notice(f"licensed under a creative commons {full} license", f"creative commons {full}", barred),
        )
    return found


# Notices by label.  Names of licences are needed words; words of their sister licences are barred.
TEMPLATES = {
    "agpl": (Notice("licensed under the gnu affero general public license version 3", "affero public"),),
    "apache-2": (Notice("licensed under the apache license version 2 0", "apache 2"),),
    "artistic-2": (Notice("licensed under the artistic license 2 0", "artistic 2"),),
    "boost": (Notice("distributed under the boost software license version 1 0", "boost software"),),
    "bsd": (
        Notice(
            "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met",
            "redistribution binary",
        ),
        Notice("released under the bsd license", "bsd"),
    ),
    "cc0": (
        Notice("licensed under cc0 1 0 universal", "cc0"),
        Notice("dedicated to the public domain under creative commons zero", "creative commons zero"),
    ),
    "epl-2": (Notice("made available under the terms of the eclipse public license 2 0", "eclipse 2"),),
    "gpl": (
        Notice("licensed under the gnu general public license version 3", "gnu general public", "affero lesser library"),
        Notice(
            "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
            "the free software foundation",
            "gnu general public",
            "affero lesser library",
        ),
    ),
    "isc": (
        Notice(
            "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
            "granted provided that the above copyright notice and this permission notice appear in all copies",
            "permission fee",
        ),
        Notice("released under the isc license", "isc"),
    ),
    "lgpl": (
        Notice("licensed under the gnu lesser general public license version 3", "lesser public", "affero"),
        Notice("licensed under the gnu library general public license version 2", "library public", "affero"),
    ),
    "mit": (
        Notice("released under the mit license", "mit"),
        Notice(
            "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files to deal in the software without restriction",
            "permission charge",
        ),
    ),
    "mpl-2": (
        Notice("subject to the terms of the mozilla public license v 2 0", "mozilla 2"),
        Notice("licensed under the mozilla public license version 2 0", "mozilla 2"),
    ),
    "unlicense": (
        Notice("this is free and unencumbered software released into the public domain", "unencumbered software"),
    ),
    "zlib": (
        Notice(
            "this software is provided as is without any express or implied warranty in no event will the authors be "
            "held liable for any damages arising from the use of this software",
            "authors arising",
            "copyright holders",
        ),
    ),
    **_creative_commons(),
}
# Over how many words a notice of one word may be spread when it runs over several lines.
WRAPPED_SPREAD = 2
MATCH = "struct<label: string, first_word: bigint, last_word: bigint, containment: double>"
SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    f"score double, matches array<{MATCH}>"
)


def _vocabulary(templates: Mapping[str, Iterable[Notice]]) -> np.ndarray:
    return np.unique(np.concatenate([hash_words(notice.text, ALPHANUMERIC) for own in templates.values() for notice in own]))


def _positions(vocabulary: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that are in the vocabulary, and their places in it."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[at] == hashes)
    return known, at[known]


def most_together(places: np.ndarray, lines: np.ndarray, kinds: np.ndarray, spread: int) -> int:
    """Most kinds of words that stand on one line, or within ``spread`` words across lines.

    Words are given by their ascending places, their lines and their kinds.
    """
    held: Counter = Counter()
    most = first = 0
    rows = list(zip(places.tolist(), lines.tolist(), kinds.tolist()))
    for place, line, kind in rows:
        held[kind] += 1
        while rows[first][1] != line and place - rows[first][0] >= spread:
            gone = rows[first][2]
            held[gone] -= 1
            if not held[gone]:
                del held[gone]
            first += 1
        most = max(most, len(held))
    return most


def template_word_counts(docs: DataFrame, templates: Mapping[str, Iterable[Notice]]) -> np.ndarray:
    """How often all documents use each template word, in the vocabulary's order."""
    vocabulary = _vocabulary(templates)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                _, at = _positions(vocabulary, split_words(data, offsets, ALPHANUMERIC).hashes)
                total += np.bincount(at, minlength=len(vocabulary))
        yield pa.RecordBatch.from_pydict({"word": np.arange(len(vocabulary)), "n": total})

    counts = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, "word long, n long")
    found = np.zeros(len(vocabulary), np.int64)
    # One row per template word.
    for word, n in counts.groupBy("word").agg(F.sum("n")).collect():
        found[word] = n
    return found


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, Iterable[Notice]] = TEMPLATES,
    containment: float = 0.8,
) -> DataFrame:
    """Licence labels of every document; ``docs`` has ``doc_id, text``.

    Returns ``doc_id, n_words``; ``n_base``, the places where a phrase's
    words stand in a row, with the smallest and largest first word (null
    without one); ``base_labels`` from these and ``labels`` with the
    templates' too, both distinct, sorted and comma-joined; ``score``, the
    largest share of a template found, 1 for a phrase and 0 for neither; and
    the matching blocks.  A null text is empty.
    """
    vocabulary, counts = _vocabulary(templates), template_word_counts(docs, templates)
    order = np.lexsort((vocabulary, counts))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    sets = []
    for label, notices in templates.items():
        for notice in notices:
            hashes = hash_words(notice.text, ALPHANUMERIC)
            own = np.unique(_positions(vocabulary, hashes)[1])
            own = own[np.argsort(rank[own])]
            named = hash_words(notice.needs, ALPHANUMERIC), hash_words(notice.bars, ALPHANUMERIC)
            sets.append((label, own, math.ceil(containment * len(own)), WRAPPED_SPREAD * len(hashes), *named))
    # A block that holds enough of a set holds one of its rarest words, up to here.
    leading = np.zeros(len(vocabulary), bool)
    for _, own, needed, *_ in sets:
        leading[own[: len(own) - needed + 1]] = True
    sequences = [(hash_words(phrase, ALPHANUMERIC), label) for phrase, label in phrases.items()]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, data, offsets in text_slices(batch.column("text")):
                n = len(offsets) - 1
                words = split_words(data, offsets, ALPHANUMERIC)
                rows = words.rows
                base: list[list[tuple[int, str]]] = [[] for _ in range(n)]
                for sequence, label in sequences:
                    at = np.flatnonzero(words.hashes[: len(rows) - len(sequence) + 1] == sequence[0])
                    for k in range(1, len(sequence)):
                        at = at[words.hashes[at + k] == sequence[k]]
                    for place in at[rows[at] == rows[at + len(sequence) - 1]]:
                        base[rows[place]].append((int(place - words.firsts[rows[place]]), label))

                matches: list[list[dict]] = [[] for _ in range(n)]
                known, token = _positions(vocabulary, words.hashes)
                if leading[token].any():
                    # A block ends at a line without words, at a full stop before white space, and with its text.
                    stops = np.isin(data, np.frombuffer(b".!?", np.uint8))
                    breaks = np.zeros(len(data), bool)
                    newlines = np.flatnonzero(data == 10)
                    breaks[newlines[1:][np.diff(np.searchsorted(words.starts, newlines)) == 0]] = True
                    breaks[1:] |= stops[:-1] & ~NOT_SPACE[data[1:]]
                    block = np.cumsum(breaks)[words.starts] + rows
                    first_of_block = np.flatnonzero(np.diff(block, prepend=-1))
                    block = np.searchsorted(block[first_of_block], block)
                    end_of_block = np.append(first_of_block[1:], len(rows))
                    candidate = np.zeros(len(first_of_block), bool)
                    candidate[block[known[leading[token]]]] = True
                    chosen = candidate[block[known]]
                    pairs = np.unique(np.stack([block[known[chosen]], token[chosen]]), axis=1)
                    for label, own, needed, spread, names, barred in sets:
                        place = np.full(len(vocabulary), len(own))
                        place[own] = np.arange(len(own))
                        at = place[pairs[1]]
                        mine, at = pairs[0][at < len(own)], at[at < len(own)]
                        blocks, group = np.unique(mine, return_inverse=True)
                        first_match = np.full(len(blocks), len(own))
                        np.minimum.at(first_match, group, at)
                        lengths = end_of_block[blocks] - first_of_block[blocks]
                        possible = (lengths >= needed) & (len(own) - first_match >= needed)
                        shared = np.bincount(group, minlength=len(blocks))
                        for b in blocks[possible & (shared >= needed)]:
                            held = words.hashes[first_of_block[b] : end_of_block[b]]
                            if not np.isin(names, held).all() or np.isin(barred, held).any():
                                continue
                            inside = slice(*np.searchsorted(known, (first_of_block[b], end_of_block[b])))
                            inside = np.arange(inside.start, inside.stop)[place[token[inside]] < len(own)]
                            places = known[inside]
                            lines = np.searchsorted(newlines, words.starts[places])
                            share = most_together(places, lines, token[inside], spread)
                            if share < needed:
                                continue
                            row = rows[first_of_block[b]]
                            start = words.firsts[row]
                            matches[row].append(
                                {
                                    "label": label,
                                    "first_word": int(first_of_block[b] - start),
                                    "last_word": int(end_of_block[b] - 1 - start),
                                    "containment": float(share / len(own)),
                                }
                            )
                joined = lambda labels: ",".join(sorted(set(labels)))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").slice(low, n),
                        "n_words": words.counts,
                        "n_base": [len(found) for found in base],
                        "first_word": pa.array([min(found)[0] if found else None for found in base], pa.int64()),
                        "last_word": pa.array([max(found)[0] if found else None for found in base], pa.int64()),
                        "base_labels": [joined(label for _, label in found) for found in base],
                        "labels": [
                            joined([label for _, label in found] + [m["label"] for m in more])
                            for found, more in zip(base, matches)
                        ],
                        "score": [
                            1.0 if found else max((m["containment"] for m in more), default=0.0)
                            for found, more in zip(base, matches)
                        ],
                        "matches": pa.array(
                            matches,
                            pa.list_(
                                pa.struct(
                                    [("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("containment", pa.float64())]
                                )
                            ),
                        ),
                    }
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(scan, SCHEMA)
