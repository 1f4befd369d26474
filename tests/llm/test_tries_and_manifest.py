"""The conversation trie, the Merkle manifest and the language model, against plain restatements of their rules."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from moodlens.llm import conversations, language_model, merkle

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def shards(spark):
    """Many small partitions, so that groups span several."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_trie_equals_a_dictionary_of_all_starts(spark, shards):
    # Made up for the test: copies, common starts, null roles, texts and numbers, ties, a long conversation, repeated rows.
    turns = [(c, t, "user" if t % 2 == 0 else None, f"hello {t if t < 2 + c % 3 else c % 7} there" if t != 3 else None)
             for c in range(90) for t in range(c % 6)]
    turns += [(c, t, "user", "the same words") for c in range(100, 160) for t in range(3)]
    turns += [(200, t, "user", f"line {t}") for t in range(40)] + [(201, t, "user", f"line {min(t, 30)}") for t in range(35)]
    turns += [(202, None, "user", "b"), (202, None, "user", "a"), (202, 0, "a", "x"), (202, 0, "a", "x"), (None, 0, "user", "x")]
    rows = spark.createDataFrame([(*t, 5) for t in turns], "conv_id long, turn long, role string, text string, name int")
    built = defaultdict(list, {c: [] for c in [*range(90), 300]})
    for c, t, role, text in sorted(turns, key=lambda x: (x[0] or 0, x[1] is not None, x[1] or 0, x[2] or "", x[3] or "")):
        if c is not None:
            built[c].append((role or "", text or ""))
    members = defaultdict(list)
    for c in sorted(built):
        for depth in range(len(built[c]) + 1):
            members[tuple(built[c][:depth])].append(c)
    children, leaves, saved = Counter(s[:-1] for s in members if s), Counter(), Counter()
    for s in sorted(members, key=len, reverse=True):
        leaves[s] += not children[s]
        if s:
            saved[s] += (len(members[s]) - 1) * len(WORDS.findall(s[-1][1]))
            leaves[s[:-1]] += leaves[s]
            saved[s[:-1]] += saved[s]
    expected = {(m[0], len(s), members[s[:-1]][0] if s else None, len(m), children[s], leaves[s], saved[s],
                 sha(",".join(str(c) for c in m if len(built[c]) == len(s)))) for s, m in members.items()}
    every = spark.createDataFrame([(c,) for c in [*range(90), 300]], "conv_id long")
    got = conversations.prefix_trie(rows.repartition(5), every).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert conversations.prefix_trie(rows.limit(0)).count() == 0


def _tree(nodes):
    """The root, and for each node the siblings left and right of its path."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, x in enumerate(at):
            first = x // 3 * 3
            proofs[i].append(("".join(nodes[first:x]), "".join(nodes[x + 1:first + 3])))
            at[i] = x // 3
        nodes = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def test_manifest_equals_trees_built_node_by_node(spark):
    field = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    # Made up for the test: a source of over 729 documents, sources of one, null and empty fields, ids far apart.
    docs = [(i * 7, f"text {i}\né" if i % 5 else None, "en" if i % 3 else None, "big", i) for i in range(800)]
    docs += [(-5, "", "", None, None), ((1 << 62) + 1, "x", None, "", 0), (3, "y", None, "é", 0), (4, "z", None, "é", 1), (5, "z", None, "a", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    by_source = defaultdict(list)
    for doc in sorted(docs):
        by_source[doc[3]].append((doc[0], sha(*(field(doc[i]) for i in (0, 3, 2, 4, 1)))))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([leaf for _, leaf in by_source[s]]) for s in order}
    root, tops = _tree([trees[s][0] for s in order])
    expected = {}
    for source, top in zip(order, tops):
        for (i, leaf), proof in zip(by_source[source], trees[source][1]):
            expected[i] = leaf, trees[source][0], root, sha(*(x for step in proof + top for x in step))
    altered = {7: "changed", 14: None}  # the second text is lost, the third document as a whole
    given = spark.createDataFrame(docs, schema)
    copy = spark.createDataFrame([(d[0], altered.get(d[0], d[1]), *d[2:]) for d in docs if d[0] != 21], schema)
    got = merkle.merkle_manifest(given.withColumn("index", given["n_chars"]), copy).collect()
    assert {r["doc_id"]: tuple(r)[1:5] for r in got} == expected and len(got) == len(docs)
    assert {r["doc_id"] for r in got if not r["verified"]} == {7, 14, 21}
    assert all(r["folded_root"] == root for r in got if r["verified"])
    assert merkle.merkle_manifest(given.limit(0), copy).count() == 0
    twice = merkle.merkle_manifest(given.union(given.limit(3)).union(given.limit(1).selectExpr("null", "text", "lang", "source", "n_chars")))
    assert twice.count() == len(docs) + 4


def test_language_model_equals_a_search_for_contexts(spark, shards):
    # Made up for the test: null and empty texts, one very long word, unknown words, upper case, bytes outside ASCII.
    vocabulary = [f"{a}{b}{c}" for a in ("pre", "pro", "é", "a" * 20) for b in ("", "fix", "gram", "ба") for c in ("", "s", "ing")]
    texts = [" ".join(vocabulary[(i * k) % len(vocabulary)] for k in range(1, 12)) for i in range(60)]
    texts += [None, "", " \n", "x" * 3000, "PREFIX prefixes qqq", "profixy\tprob é"] * 3
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(3)
    lowered = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    tokens = {i: [w.encode() for w in WORDS.findall((t or "").translate(lowered))] + [b""] for i, t in enumerate(texts)}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in tokens}
    counts = Counter(w for i in tokens if not held[i] for w in tokens[i])
    total, followers = sum(counts.values()), defaultdict(Counter)
    order = language_model.ORDER
    padded = {i: b"\xff" * order + (t or "").translate(lowered).encode() + b"\xff" for i, t in enumerate(texts)}
    for text in (padded[i] for i in padded if not held[i]):
        for at in range(order, len(text)):
            for k in range(order + 1):
                followers[text[at - k:at]][text[at]] += 1

    def chance(text):
        log = 0.0
        for at in range(order, len(text)):
            byte, out = text[at], set()
            for k in range(order, -1, -1):
                left = {b: n for b, n in followers.get(text[at - k:at], {}).items() if b not in out}
                if byte in left:
                    log += math.log10((left[byte] - 0.5) / sum(left.values()))
                    break
                if left:
                    log += math.log10(len(left) / 2 / sum(left.values()))
                    out |= left.keys()
            else:
                log -= math.log10(256 - len(out))
        return log

    got = {r["doc_id"]: r for r in language_model.score_documents(docs).collect()}
    assert len(got) == len(texts) and any(held.values())
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert tuple(got[i])[:5] == (i, held[i], len(own), sum(counts[w] > 0 for w in own), total)
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["score"] == pytest.approx(chance(padded[i]))
    assert language_model.score_documents(docs.limit(0)).count() == 0
    alone = language_model.score_documents(docs.filter(f"doc_id = {next(i for i in held if held[i] and texts[i])}")).first()
    assert alone["train_tokens"] == 0 and alone["score"] < 0


def test_language_model_expects_words_after_the_ones_before_them(spark):
    # Made up for the test: each word is as frequent as the others, but has its own successor.
    texts = ["red wine", "old town"] * 40 + ["red town", "old wine"]
    got = language_model.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    scores = {texts[r["doc_id"]]: r["score"] for r in got}
    assert scores["red wine"] + scores["old town"] > scores["red town"] + scores["old wine"] + 1
