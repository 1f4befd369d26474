"""License scans: fuzzy search for short license notices."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from moodlens.llm.common import map_arrow, read_table

#: Phrases whose words must stand consecutively, and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

_CC_TERMS = {"nc", "nd", "sa"}
#: Short notices as (label, words, names one or two letters apart from others: a match must hold
#: the same of them as the notice, without error).
NOTICES = [
    ("mit", "released under the mit license", {"mit"}),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", set()),
    ("apache-2", "licensed under the apache license version 2 0", set()),
    ("gpl-3", "licensed under the gnu general public license version 3", set()),
    ("lgpl-3", "gnu lesser general public license version 3", set()),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", set()),
    ("bsd", "redistribution and use in source and binary forms with or without modification", set()),
    ("cc-by-nc", "licensed under cc by nc 4 0", _CC_TERMS),
    ("cc-by-sa", "licensed under cc by sa 4 0", _CC_TERMS),
    ("cc-by", "creative commons attribution 4 0 international", _CC_TERMS),
]
#: One error for so many characters of a notice.
CHARACTERS_PER_ERROR = 12

_NOT_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128
                   else 32 for b in range(256))
_NUMBER = re.compile(r"[0-9]+")
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@cache
def _searches() -> list[tuple]:
    """Each notice with its seeds: k + 1 parts, one of which any match with k errors leaves whole."""
    import regex

    found = []
    for label, notice, names in NOTICES:
        errors = len(notice) // CHARACTERS_PER_ERROR
        cuts = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
        seeds = [(notice[a:b].encode(), a) for a, b in zip(cuts, cuts[1:])]
        pattern = rf"(?<!\S)(?:{regex.escape(notice, literal_spaces=True)}){{e<={errors}}}(?!\S)"
        # The next match, and the fewest edits that explain a match.
        found.append((label, notice, names, errors, seeds, regex.compile("(?e)" + pattern), regex.compile("(?b)" + pattern)))
    return found


def _places(text: bytes, part: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def scan_text(raw: bytes) -> dict:
    """Phrases and fuzzy notices in one text.

    ``notices`` are dicts with label, edits, first and last word, and start and end as
    character offsets in the text.
    """
    words = raw.translate(_NOT_WORDS).split()
    text = b" " + b" ".join(words) + b" "
    base = [(text.count(b" ", 0, at), label, len(phrase.split())) for phrase, label in PHRASES.items()
            for at in _places(text, f" {phrase} ".encode())]
    spans = {}
    for label, notice, names, errors, seeds, following, closest in _searches():
        held = names.intersection(notice.split())
        windows = sorted({(max(0, at - offset - errors), at - offset + len(notice) + errors + 1)
                          for seed, offset in seeds for at in _places(text, seed)})
        joined: list[list[int]] = []
        for a, b in windows:
            if joined and a <= joined[-1][1]:
                joined[-1][1] = b
            else:
                joined.append([a, b])
        for a, b in joined:
            while a and text[a - 1] != 32:
                a -= 1
            while b < len(text) and text[b] != 32:
                b += 1
            part = text[a:b].decode()
            for near in following.finditer(part):
                m = closest.search(near[0])
                if names.intersection(m[0].split()) == held and _NUMBER.findall(m[0]) == _NUMBER.findall(notice):
                    start = near.start() + m.start() + len(m[0]) - len(m[0].lstrip())
                    first = text.count(b" ", 0, a + len(part[:start].encode())) - 1
                    key = label, first, first + m[0].strip().count(" ")
                    score = 1 - sum(m.fuzzy_counts) / len(notice)
                    spans[key] = max(spans.get(key, (0, 0)), (score, -sum(m.fuzzy_counts)))
    notices = []
    if spans:
        at = [m.span() for m in _WORD.finditer(raw.translate(_LOWERED))]
        notices = [{"label": k[0], "edits": -v[1], "first_word": k[1], "last_word": k[2],
                    "start": len(raw[:at[k[1]][0]].decode(errors="replace")),
                    "end": len(raw[:at[k[2]][1]].decode(errors="replace"))} for k, v in sorted(spans.items())]
    starts = [b[0] for b in base]
    labels = {b[1] for b in base}
    return {"n_words": len(words), "n_base": len(base), "first_word": min(starts, default=None),
            "last_word": max(starts, default=None), "base_labels": ",".join(sorted(labels)),
            "labels": ",".join(sorted(labels | {k[0] for k in spans})),
            "score": 1.0 if base else max((v[0] for v in spans.values()), default=0.0), "notices": notices}


_LOWERED = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find license phrases and notices in every whole text, also where a notice has typing errors.

    A notice of n characters may hold k = n // 12 errors. Cut into k + 1 parts, one part
    must then stand in the text unchanged: exact searches for the parts find the few
    places worth a look, where bounded-error matching decides and counts the edits. Only
    names that one or two errors turn into another license's, such as mit, nc and sa, and the
    numbers of versions must be free of them.
    One row for each input row: doc_id, n_words, n_base, first_word, last_word,
    base_labels, labels, score (1 for an exact phrase, else the best notice's share of
    unchanged characters, 0 without any) and notices with their spans. A null text counts
    as empty. Other columns are ignored.
    """
    notice = pa.struct([("label", pa.string()), ("edits", pa.int32()), ("first_word", pa.int64()),
                        ("last_word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
    kinds = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
             "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(), "notices": pa.list_(notice)}

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = [scan_text(x.as_py() or b"") for x in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[k] for r in rows], t) for k, t in kinds.items())],
                                         ["doc_id", *kinds])

    return map_arrow(
        docs.select(docs["doc_id"].cast("long"), docs["text"].cast("binary")), scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, notices array<struct<label:string,edits:int,first_word:bigint,last_word:bigint,"
        "start:bigint,end:bigint>>")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(read_table(spark, base_dir, "documents"))
