"""SentencePiece encoding and decoding through a table of distinct marked words."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from moodlens.llm.common import map_arrow, read_table

MARK = "▁"
TABLE_WORDS = 1 << 18
TEXTS_AT_ONCE = 256
_WORDS = re.compile(" ( *[^ ]*)")


class WordTable(dict):
    """Marked word -> its ids joined by commas; each distinct word is segmented once.

    A marked word is a run of spaces with what follows it up to the next space; its key
    leaves out the first space. ``altered`` has the words that decode to something else.
    The table starts anew beyond ``TABLE_WORDS`` entries, which bounds its memory and
    changes no result.
    """

    def __init__(self, model: str):
        import sentencepiece

        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=model)
        self.altered: dict[str, str] = {}
        self.mark = self.model.piece_to_id(MARK)
        across = re.compile(f"[^{MARK}]{MARK}")
        size = self.model.vocab_size()
        self.digits = [str(i) for i in range(size)]
        crossing = [p for p in map(self.model.id_to_piece, range(size)) if across.search(p)]
        plain = self.model.normalize("a  bＡ ") == f"{MARK}a{MARK}{MARK}bＡ{MARK}"
        if crossing or not plain:
            raise ValueError("this model's pieces cross spaces or it rewrites texts; words can't be encoded apart")

    def add(self, words: set[str]) -> None:
        """Segment the words that the table lacks."""
        new = [word for word in words if word not in self]
        if not new:
            return
        # The model puts the first space back, but not for an empty text.
        ids = [own or [self.mark] for own in self.model.encode(new, num_threads=1)]
        self.update(zip(new, [",".join([self.digits[i] for i in own]) for own in ids]))
        if self.model.decode([i for own in ids for i in own]) != " ".join(new):
            decoded = (self.model.decode([self.mark, *own])[1:] for own in ids)
            self.altered |= {word: text for word, text in zip(new, decoded) if text != word}

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """For each text its ids, joined by commas, and the text they decode to."""
        texts = [text.replace(MARK, " ") for text in texts]
        split = [_WORDS.findall(" " + text) if text else [] for text in texts]
        if len(self) > TABLE_WORDS:
            self.clear()
            self.altered.clear()
        self.add(set().union(*split))
        for text, words in zip(texts, split):
            if self.altered and not self.altered.keys().isdisjoint(words):
                text = " ".join([self.altered.get(word, word) for word in words])
            yield ",".join([self[word] for word in words]), text


_TABLES: dict[str, WordTable] = {}


def word_table(model: str) -> WordTable:
    """The task's table for ``model``, loaded with its first batch; ``free_tables`` drops it with the last."""
    if model not in _TABLES:
        _TABLES[model] = WordTable(model)
    return _TABLES[model]


def free_tables() -> None:
    _TABLES.clear()


def encode_texts(docs: DataFrame, model: str | None = None, texts: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Encode every whole text exactly as the SentencePiece library does, and decode it again.

    ``model`` is a model file on the driver (default: ``piece_bpe_32k.model`` in
    TOKENIZER_DIR); Spark sends it to all executors. Where no piece crosses a space,
    words are independent: each distinct word is segmented once for a task's table and
    its ids are put back at every position where it stands. One row for each input row:
    doc_id, n_tokens, ids_sha256, decoded_sha256, with ``texts`` also ids and decoded, and
    the columns named in ``carry``. A null text counts as empty and gives no ids. Other
    columns are ignored.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs.sparkSession.sparkContext.addFile(model)
    name = os.path.basename(model)
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", ids array<int>, decoded string" if texts else ""
    names = [f.split()[0] for f in schema.split(", ")]
    schema += "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)

    def encode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        table = word_table(SparkFiles.get(name))
        columns: list[list] = [[], [], [], [], []]
        slices = (batch.column(1).slice(i, TEXTS_AT_ONCE) for i in range(0, len(batch), TEXTS_AT_ONCE))
        for ids, decoded in chain.from_iterable(table.encode([x or "" for x in s.to_pylist()]) for s in slices):
            row = (ids.count(",") + bool(ids), hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
            row += ([int(i) for i in ids.split(",") if i], decoded) if texts else ()
            for column, value in zip(columns, row):
                column.append(value)
        kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.string()][:5 if texts else 3]
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *arrays, *batch.columns[2:]], [*names, *carry])

    return map_arrow(docs.select(docs["doc_id"].cast("long"), docs["text"], *carry), encode, schema, free_tables)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and fingerprints of every document's ids and decoded text."""
    return encode_texts(read_table(spark, base_dir, "documents"))
