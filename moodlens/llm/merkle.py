"""Merkle manifest of a table of documents, and checks of a copy against it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlens.llm.common import saved
from moodlens.operators.ranking import global_row_number

FAN = 3
#: So many levels of a tree are reduced at once, in arrays with a slot for each node.
LEVELS = 6
SLOTS = FAN ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: A directory's counts are summed in groups of 2**18 neighbours, then those groups' counts likewise.
DIRECTORY_BITS = 18
_EVERY = "every source"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaves(docs: DataFrame) -> DataFrame:
    """For each document its leaf, its source as a name that is never null, and its id as a number."""
    text = [docs[c].cast("string") for c in FIELDS]
    return docs.select(
        docs["doc_id"], F.coalesce(docs["doc_id"].cast("long"), F.lit(-(1 << 63))).alias("id"),
        F.coalesce(F.concat(F.lit("s"), docs["source"]), F.lit("-")).alias("group"),
        digest(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in text)).alias("leaf"))


def _places_before(counts: DataFrame, bits: int) -> DataFrame:
    """For ``counts`` (group, at, n): how many a group has before ``at`` (``before``), and in all (``count``)."""
    if bits <= DIRECTORY_BITS:
        base = counts.select("*", F.lit(0).alias("base"), F.sum("n").over(Window.partitionBy("group")).alias("count"))
        block = Window.partitionBy("group")
    else:
        upper = counts.groupBy("group", F.shiftright("at", DIRECTORY_BITS).alias("at")).agg(F.sum("n").alias("n"))
        upper = _places_before(upper, bits - DIRECTORY_BITS)
        base = counts.withColumn("block", F.shiftright("at", DIRECTORY_BITS)).join(
            upper.select("group", F.col("at").alias("block"), F.col("before").alias("base"), "count"), ["group", "block"])
        block = Window.partitionBy("group", "block")
    earlier = F.sum("n").over(block.orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
    return base.withColumn("before", F.col("base") + F.coalesce(earlier, F.lit(0)))


def with_ranks(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Add to ``rows`` each id's place among the distinct ``ids`` of its group (``index``), and their number (``count``).

    The ids of a group form a bitmap, of which only words with a bit are kept. A directory
    holds the bits before each word; the place is that number and the bits before it in its
    own word. So ids are counted, not sorted.
    """
    words = ids.groupBy("group", F.shiftright("id", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, CAST(id & 63 AS INT)))").alias("bits"))
    words = _places_before(words.withColumn("n", F.bit_count("bits").cast("long")), 58)
    return (rows.withColumn("at", F.shiftright("id", 6)).join(words.select("group", "at", "bits", "before", "count"), ["group", "at"])
            .withColumn("index", F.col("before") + F.expr("bit_count(bits & ~shiftleft(-1L, CAST(id & 63 AS INT)))"))
            .drop("at", "bits", "before", "id"))


def _lifted(nodes: str) -> Column:
    """The digests of every ``FAN`` neighbours."""
    run = lambda i: digest(F.array_join(F.slice(nodes, i * FAN + 1, F.lit(FAN)), ""))
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FAN).cast("int")), run)


def build_tree(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Reduce the nodes (group, index, node, count) of each group to one.

    Each round gathers up to 729 neighbours into an array and reduces it by six levels, or
    as many as the group still has. Returns the rounds' arrays and the groups' top nodes.
    """
    rounds = []
    while True:
        slots = nodes.groupBy("group", "index", "count").agg(F.min("node").alias("node"))
        part = slots.groupBy("group", F.floor(F.col("index") / SLOTS).alias("chunk"), "count").agg(
            F.sort_array(F.collect_list(F.struct("index", "node")))["node"].alias("level_0"))
        for k in range(LEVELS):
            part = part.withColumn(f"level_{k + 1}", F.when(F.col("count") > FAN ** k, _lifted(f"level_{k}")))
        rounds.append(saved(part, "merkle-levels"))
        top = F.coalesce(*(F.col(f"level_{k}") for k in range(LEVELS, -1, -1)))[0]
        nodes = rounds[-1].select("group", F.col("chunk").alias("index"), top.alias("node"), F.ceil(F.col("count") / SLOTS).alias("count"))
        if (nodes.agg(F.max("count")).first()[0] or 0) <= 1:
            return rounds, nodes


def add_proofs(nodes: DataFrame, rounds: list[DataFrame], top: DataFrame) -> DataFrame:
    """Add to ``nodes`` the columns of ``top`` (group, index, proof, ...), with the proof from the node on.

    A proof has, level by level, the siblings on a node's left and on its right.
    """
    for depth in reversed(range(len(rounds))):
        below = rounds[depth - 1].select("group", F.col("chunk").alias("index")) if depth else nodes
        part = rounds[depth].join(top.withColumnsRenamed({"index": "chunk", "proof": "above"}), ["group", "chunk"])
        steps = []
        for k in range(LEVELS):
            place = F.floor(F.col("index") % SLOTS / FAN ** k).cast("int")
            side = lambda start, n: F.array_join(F.slice(f"level_{k}", start, n), "")
            steps.append(F.when(F.col(f"level_{k + 1}").isNotNull(), F.struct(
                side(place - place % FAN + 1, place % FAN).alias("left"), side(place + 2, FAN - 1 - place % FAN).alias("right"))))
        proof = F.concat(F.filter(F.array(*steps), lambda step: step.isNotNull()), F.col("above"))
        top = (below.withColumn("chunk", F.floor(F.col("index") / SLOTS)).join(part.drop("count"), ["group", "chunk"])
               .select(*below.columns, proof.alias("proof"), *(c for c in top.columns if c not in ("group", "index", "proof"))))
    return top


def folded(leaf: str, proof: str) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, F.col(leaf), lambda node, step: digest(step["left"], node, step["right"]))


def merkle_manifest(docs: DataFrame, received: DataFrame | None = None) -> DataFrame:
    """A manifest that proves of each document that it belongs to the table, and what it holds.

    A leaf is the SHA-256 digest of a document's fields. The leaves of a source, in the order
    of doc_id, are reduced three by three to its subroot, and the subroots, in the order of
    the sources (null first), to the root. One row per document: doc_id, leaf, subroot, root,
    proof (siblings to the left and right on each level) and proof_sha256 (of the siblings
    one after another). With a copy of the documents in ``received`` also folded_root (from
    the received document's leaf and this proof; null if it is missing) and verified
    (whether that is the root).

    Null fields differ from empty ones. A null doc_id counts as the smallest. Where a source
    has several rows with one doc_id, the smallest leaf stands for all of them, in the tree
    and in a received copy. An empty table has no rows. Other columns are ignored.
    """
    rows = leaves(docs)
    if received is not None:
        copy = leaves(received).groupBy("group", "id").agg(F.min("leaf").alias("received"))
        rows = rows.join(copy, ["group", "id"], "left")
    rows = saved(with_ranks(rows, leaves(docs)), "merkle-leaves")
    rounds, subroots = build_tree(rows.withColumnRenamed("leaf", "node"))

    sources = global_row_number(docs.sparkSession, subroots.select(F.col("group").alias("source"), "node"), [F.col("source")], "place")
    sources = saved(sources.select(F.lit(_EVERY).alias("group"), (F.col("place") - 1).alias("index"), "source", "node",
                                   F.count("*").over(Window.partitionBy()).alias("count")), "merkle-sources")
    top_rounds, root = build_tree(sources)
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    root = root.select("group", "index", nothing.alias("proof"), F.col("node").alias("root"))
    subroots = (add_proofs(sources, top_rounds, root)
                .select(F.col("source").alias("group"), F.lit(0).cast("long").alias("index"), "proof", F.col("node").alias("subroot"), "root"))
    proved = add_proofs(rows, rounds, subroots)
    siblings = F.transform("proof", lambda step: F.concat(step["left"], step["right"]))
    columns = ["doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256")]
    if received is not None:
        proved = proved.withColumn("folded_root", folded("received", "proof"))
        columns += ["folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")]
    return proved.select(*columns, "proof")
