"""Label feed decoding and quarantine against Python's strict UTF-8 decoder."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from moodlens.plans import stream_jobs

LABELS = {"Negative", "Neutral", "Positive"}


def _decode(raw):
    if raw is None:
        return None
    try:
        return raw.decode("utf-8", errors="strict")
    except UnicodeDecodeError:
        return None


def _records(base):
    table = pq.read_table(os.path.join(base, "label_feed.parquet")).to_pylist()
    out = {}
    for r in table:
        out[(r["topic"], r["partition"], r["offset"])] = r
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_index_decodes_like_python(spark, request, which):
    base = request.getfixturevalue(which)
    records = _records(base)
    got = {(r.topic, r.partition, r.offset): (r.key_text, r.value_text)
           for r in stream_jobs.index_label_feed(spark, base).collect()}
    assert set(got) == set(records)
    for k, r in records.items():
        assert got[k] == (_decode(r["key"]), _decode(r["value"])), k


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_quarantine_like_python(spark, request, which):
    base = request.getfixturevalue(which)
    expected = {}
    for k, r in _records(base).items():
        raw = r["value"]
        text = _decode(raw)
        if raw is None:
            expected[k] = (None, "null")
        elif text is None:
            expected[k] = (raw.hex(), "not_utf8")
        elif text not in LABELS:
            expected[k] = (raw.hex(), "unknown_label")
    got = {(r.topic, r.partition, r.offset): (r.value_hex, r.reason)
           for r in stream_jobs.label_feed_quarantine(spark, base).collect()}
    assert got == expected
