"""Operators that read each text, against plain restatements of their rules."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from moodlens.llm import licenses, mixing, pieces, quality_model, quality_rules, suffixes
from moodlens.llm.common import saved

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, host string, size long"
LINE = "All rights of this page are held by its owner"
LONG = " ".join(f"w{i}" for i in range(30_000))
#: Made up for the test: null, empty, blank, long, repeated and odd texts.
TEXTS = [None, "", " ", "a", "\n\n", "  two  spaces ", "é　x ▁ ▁ 😀\n\t#*$", LONG, "la " * 300, "x" * 500, LONG[:3000],
         "one\none\ntwo\none", *(f"{LINE}\n" + " ".join(f"t{i}x{j}" for j in range(60)) for i in range(9)),
         *(f"t{i}\n{LINE}\n" + " ".join(f"u{i}" for _ in range(5)) for i in range(9))]
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None, None if i % 4 == 3 else f"s{i % 4}", 1, "clash", 7) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_pieces_equal_the_library(docs, none):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = by_id(pieces.encode_texts(docs, texts=True))
    for i, text in enumerate(TEXTS):
        ids = model.encode(text or "")
        assert got[i]["ids"] == ids and got[i]["decoded"] == model.decode(ids) and got[i]["n_tokens"] == len(ids)
        assert got[i]["ids_sha256"] == sha(",".join(map(str, ids)))
    assert pieces.encode_texts(none).count() == 0


def test_second_fingerprints_follow_the_bytes_alone():
    data = np.frombuffer(random.Random(4).randbytes(300) * 2 + bytes(300), np.uint8)
    checks = suffixes.string_checks(data, np.arange(len(data) - 99))
    strings = [data[i:i + 100].tobytes() for i in range(len(data) - 99)]
    assert len(set(zip(strings, checks.tolist()))) == len(set(strings)) == len(set(checks.tolist()))
    assert (suffixes.string_checks(data[37:], np.arange(50)) == checks[37:87]).all()


def test_repeats_equal_a_search_for_every_string(docs, none):
    got, seen = by_id(suffixes.remove_repeats(docs.union(docs.filter("doc_id = 1")))), set()
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if (part := data[at:at + 100]) in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(part)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["kept_sha256"]) == (len(data), sum(gone), sha(kept))
        assert got[i]["n_spans"] == len(re.findall(b"\1+", bytes(gone)))
    assert suffixes.remove_repeats(none).count() == 0


def test_quality_measures_and_boilerplate(docs, none):
    got = by_id(quality_rules.apply_quality_rules(docs.withColumn("source", docs["host"])))
    for i, text in enumerate(TEXTS):
        words = WORDS.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        often = {k + j for k in range(len(words) - 2) for j in range(3) if windows[tuple(words[k:k + 3])] > 1}
        lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
                    len(often))
        assert tuple(got[i][k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        assert got[i]["n_removed_words"] == (10 if LINE in (text or "") else 0)
    assert got[12]["kept"] and not got[25]["kept"] and not got[0]["kept"]
    assert quality_rules.apply_quality_rules(none).count() == 0


def test_copies_of_a_text_are_not_boilerplate(spark):
    text = "\n".join(" ".join(f"{a}{b}" for b in range(20)) for a in "abcde")
    rows = spark.createDataFrame([(i, text, "s") for i in range(40)], "doc_id long, text string, source string")
    assert quality_rules.apply_quality_rules(rows).filter("kept").count() == 40


def test_a_block_of_lines_is_boilerplate_as_a_whole(spark):
    block = [f"menu entry {i} of this site" for i in range(5)]
    own = lambda i: " ".join(f"p{i}x{j}" for j in range(80))
    # One text repeats a line among different neighbours; that is still one document.
    often = "\n".join(f"a line of its own\n{own(100 + i)}" for i in range(20))
    rows = [(i, "\n".join([*block, own(i)]), "s") for i in range(40)] + [(40, often, "s")]
    got = by_id(quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert all(got[i]["removed_lines"] == [0, 1, 2, 3, 4] for i in range(40)) and got[40]["removed_lines"] == []


def test_rows_without_an_id_stay_apart(spark):
    own = lambda i: " ".join(f"q{i}x{j}" for j in range(200))
    texts = [own(1), "short", None, f"{own(2)}\n{own(3)}", own(2), f"{LINE}\n{own(4)}"]
    others = [(i, f"{LINE}\n{own(i)}", "s") for i in range(10, 20)]
    docs = spark.createDataFrame([(None, t, "s") for t in texts] + others, "doc_id long, text string, source string")
    left = [r["text"] for r in suffixes.cut_repeats(spark, docs).collect() if r["doc_id"] is None]
    assert {own(1), "short", None, f"{LINE}\n{own(4)}"} <= set(left)
    # Of the text that stands in two rows, one copy is left.
    assert sum((t or "").count(own(2)) for t in left) == 1 and sum((t or "").count(own(3)) for t in left) == 1
    good = [r["text"] for r in quality_rules.keep_good_documents(spark, docs).collect() if r["doc_id"] is None]
    assert sorted(good) == sorted([own(1), texts[3], own(2), own(4)])


def test_license_notices(spark, docs, none):
    # Made up for the test: notices with typing errors.
    texts = ["Under The MIT  License. under the mit license", "é Relaesed under the MIT license", "apache license, version 20",
             "Licensed under the\n# Apache Licence, Version 2.0", "released under the mpl license", "CC-BY-NC"]
    got = [licenses.scan_text(t.encode()) for t in texts]
    assert [r["base_labels"] for r in got] == ["mit", "mit", "", "", "", "cc-by-nc"]
    assert [r["labels"] for r in got] == ["mit", "mit", "", "apache-2", "", "cc-by-nc"]
    assert (got[0]["n_base"], got[0]["first_word"], got[0]["last_word"]) == (2, 0, 4)
    notice = got[3]["notices"][0]
    assert (texts[3][notice["start"]:notice["end"]], notice["edits"]) == (texts[3], 1)
    assert licenses.scan_licenses(docs).count() == len(TEXTS) and licenses.scan_licenses(none).count() == 0


@pytest.mark.parametrize("text, labels", [
    # Made up for the test: errors in the telling words, and names that differ in a letter or two.
    ("licensed under the apche license version 2 0", "apache-2"),
    ("permission is hereby granted free of chrge to any person obtaining a copy", "mit"),
    ("redistribution and use in source and binray forms with or without modification", "bsd"),
    ("licensed under the gnu genral public license version 3", "gpl-3"),
    ("gnu leser general public license version 3", "lgpl-3"),
    ("subject to the terms of the mozila public license v 2 0", "mpl-2"),
    ("creative commons atribution 4 0 international", "cc-by"),
    ("licensed under cc bi sa 4 0", "cc-by-sa"),
    ("creative commons attribution nc 4 0 international", ""),
    ("licensed under cc by nd 4 0", ""),
    ("released under the mpl license", ""),
    ("subject to the terms of the eclipse public license v 2 0", ""),
    ("gnu affero general public license version 3", ""),
    ("licensed under the gnu general public license version 2", ""),
    ("licensed under the gnu generl public licence version 3", "gpl-3"),
    ("gnu lesser general public license version 2 1", ""),
    ("licensed under the apache license version 1 1", ""),
    ("subject to the terms of the mozilla public license v 1 1", ""),
])
def test_license_notices_with_errors_anywhere(text, labels):
    assert licenses.scan_text(text.encode())["labels"] == labels


def test_stacked_license_notices_are_all_found():
    # Made up for the test: a misspelt notice right before a clean one.
    text = "relased under the mit license released under the mit license egnu hlesser general public license version 3"
    found = [(n["label"], n["first_word"], n["edits"]) for n in licenses.scan_text(text.encode())["notices"]]
    assert found == [("lgpl-3", 10, 2), ("mit", 0, 1), ("mit", 5, 0)]


def test_mix_meets_its_targets(spark, docs, none):
    # Made up for the test: sources from 6 to 6,000 words, one with a document of half its words.
    sizes = {None: [7, 3, 5], "a": [1 + i % 7 for i in range(1500)], "b": [4], "c": [300, *(20 + i % 9 for i in range(15))],
             "d": [50 + i % 90 for i in range(40)], "é": [2, 2, 2]}
    rows = [(100 * i + j, "w " * n, s) for i, s in enumerate(sizes) for j, n in enumerate(sizes[s])]
    rows = [(i if i < 100 else i + 10_000, t, s) for i, t, s in rows]
    got = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, total = {s: 1 + i % 3 for i, s in enumerate(order)}, {s: sum(n) for s, n in sizes.items()}
    left, free, target = sum(total.values()), set(sizes), {}
    while over := [s for s in free if left * weight[s] / sum(weight[x] for x in free) > 3 * total[s]]:
        for s in over:
            target[s] = 3 * total[s]
        free -= set(over)
        left = sum(total.values()) - sum(target.values())
    target |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
    taken = {s: sum(r["taken"] for r in got if r["source"] == s) for s in sizes}
    for r in got:
        assert r["target"] == pytest.approx(target[r["source"]]) and r["source_size"] == total[r["source"]]
        assert r["taken"] == len(r["positions"]) * r["size"] <= 3 * r["size"] and all(0 <= p <= 1 for p in r["positions"])
    assert len(got) == len(rows)
    for s in sizes:  # no document that is left would bring the source nearer to its target
        assert abs(taken[s] - target[s]) <= max(min(sizes[s]), 0.05 * target[s])
    assert mixing.mix_documents(docs).count() == len(TEXTS) and mixing.mix_documents(none).count() == 0


def test_stages_keep_columns_with_clashing_names(spark):
    own = lambda i: " ".join(f"z{i}x{j}" for j in range(70))
    names = ["kept", "missing", "row_key", "removed_lines", "of_doc", "of_row", "key", "file", "row", "before", "place", "present",
             "doc", "size", "part", "end", "due", "order", "position", "target"]
    docs = spark.createDataFrame([(i, own(i), "s", 7, *names) for i in range(12)],
                                 "doc_id long, text string, source string, n_chars long, " + ", ".join(f"`{n}` string" for n in names))
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, saved(stage(spark, docs, ""), name.replace(" ", "-"))
        if name != "sentence pieces":
            assert docs.columns == before.columns and docs.select(*names).distinct().collect() == [tuple(names)]
            assert docs.select("doc_id").distinct().count() == 12
    assert sorted(r["place"] for r in docs.collect()) == list(range(docs.count()))


def test_pipeline_on_an_empty_table(spark, tmp_path):
    rows = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_training_order_survives_files(spark):
    # Later files are larger, so Spark reads them first.
    rows = [(i, "a " * (1 + i % 7), f"s{i % 3}", i) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    sequence = mixing.training_sequence(spark, docs).collect()
    ordered = spark.createDataFrame([(*r, at) for at, r in enumerate(sequence)], [*docs.columns, "at"])
    sliced = ordered.repartitionByRange(6, F.floor(F.sqrt(F.col("at") / 100))).sortWithinPartitions("at")
    table = saved(sliced.drop("at"), "sequence")
    assert len(table.inputFiles()) > 3
    got = corpus_pipeline.encode(spark, table, "").orderBy("place").collect()
    assert [r["place"] for r in got] == list(range(len(sequence)))
    assert [r["doc_id"] for r in got] == [r["doc_id"] for r in sequence]


def test_quality_model_on_held_out_documents(spark, docs, none):
    r = np.random.default_rng(1)
    words = ["".join(r.choice(list("abcdef"), 5)) for _ in range(400)]
    text = lambda good: " ".join(w if good else w.upper() + "!!" for w in r.choice(words, 300))
    rows = [(i, text(i % 3 > 0), i % 3 > 0) for i in range(300)]
    given = spark.createDataFrame(rows, "doc_id long, text string, quality boolean")
    model = quality_model.train_quality_model(given.drop("quality"), given.select("doc_id", "quality"))
    held = [x for x in quality_model.score_quality(given, model).collect() if x["held_out"]]
    assert len(held) > 30 and all(x["predicted"] == (x["doc_id"] % 3 > 0) for x in held)
    unlabelled = quality_model.train_quality_model(docs, given.select("doc_id", "quality").limit(0))
    assert all(0 <= x["score"] <= 1 for x in quality_model.score_quality(docs, unlabelled).collect())
    assert quality_model.score_quality(none, model).count() == 0
