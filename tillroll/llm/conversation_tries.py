"""The prefix trie of conversations: which of them start with the same turns.

A node stands for a sequence of first turns; the conversations that start with
it are its members.  Most conversations that share their first turns share
many of them, or part early, so the trie is found block by block:

1. Turns are hashed and grouped into blocks of a fixed number of turns, and
   each block gets the digest of all turns before it.
2. Conversations with the same digest are siblings.  Where all siblings go on
   with the same block, its turns form one chain of nodes with the same members.
3. Only where siblings diverge within a block is it split into single turns.

Everything below a node is summed up through its members.  Each node belongs
to its smallest member, and once a conversation is the smallest of a node it
is so for all later ones; the turns before that point are those it shares.  So
one grouped sum over the members gives each node the totals of its subtree,
without walking up or down the trie.

Texts are left behind after hashing.  All groups, that of the root included,
are summed up before the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.integrity import with_parent
from tillroll.session import stored

WORD = r"[^\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _node(depth: Column, x: Column, y: Column) -> Column:
    """A node's name: its depth, and 128 bits over its turns and their places."""
    return F.concat_ws(":", depth.cast("string"), x.cast("string"), y.cast("string"))


def _blocks(turns: DataFrame, length: int) -> DataFrame:
    """One row for each block of a conversation, with what came before it."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
        F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), role, text).alias("y"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    placed = hashed.withColumn("depth", F.row_number().over(in_order).cast("long"))
    turn = F.struct("depth", F.xxhash64("x", "depth").alias("x"), F.xxhash64("y", "depth").alias("y"), "words")
    blocks = placed.select("conv_id", F.floor((F.col("depth") - 1) / length).alias("block"), turn.alias("turn")).groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"), F.bit_xor("turn.x").alias("x"), F.bit_xor("turn.y").alias("y"), F.sum("turn.words").alias("words")
    )
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    before = [F.coalesce(total.over(earlier), F.lit(0)).alias(name) for name, total in (("x0", F.bit_xor("x")), ("y0", F.bit_xor("y")), ("words0", F.sum("words")))]
    return blocks.select("*", *before, F.sum(F.size("turns")).over(whole).alias("length"), F.sum("words").over(whole).alias("all_words"))


def _chains(blocks: DataFrame, length: int) -> DataFrame:
    """One row for each member of a chain: a run of nodes that have the same members.

    ``node`` names the last node of the chain and ``parent`` the one before its first.
    """
    blocks = stored(blocks.withColumn("siblings", _node(F.col("block") * length, F.col("x0"), F.col("y0"))), "turn-blocks")
    content = F.struct(F.size("turns"), "x", "y")
    diverging = blocks.groupBy("siblings").agg(F.min(content).alias("low"), F.max(content).alias("high")).where("low != high").select("siblings", F.lit(True).alias("diverge"))
    flagged = with_parent(blocks, diverging, "siblings", "left")

    def until(n: Column, part: str) -> Column:
        """The total of ``part`` over everything up to the block's first ``n`` turns."""
        values = F.transform(F.slice("turns", F.lit(1), n), lambda t: t[part])
        if part == "words":
            return F.aggregate(values, F.col("words0"), lambda a, b: a + b)
        return F.aggregate(values, F.col(f"{part}0"), lambda a, b: a.bitwiseXOR(b))

    def chain(first: Column, n: Column) -> Column:
        """The chain of ``n`` turns from the block's turn ``first`` (from 0) on."""
        start, end = F.col("block") * length + first, first + n
        return F.struct(
            (start + 1).alias("first"), (start + n).alias("last"),
            _node(start, until(first, "x"), until(first, "y")).alias("parent"), _node(start + n, until(end, "x"), until(end, "y")).alias("node"),
            until(first, "words").alias("words_before"), F.transform(F.slice("turns", first + 1, n), lambda t: t["words"]).alias("words"),
        )

    size = F.size("turns")
    single = F.transform(F.sequence(F.lit(0), size - 1), lambda i: chain(i, F.lit(1)))
    split = F.when(F.col("diverge"), single).otherwise(F.array(chain(F.lit(0), size)))
    return flagged.select("conv_id", "length", "all_words", F.explode(split).alias("chain")).select("conv_id", "length", "all_words", "chain.*")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = 4) -> DataFrame:
    """One row for every distinct sequence of first turns, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are
    ordered by ``turn``, null first, and equal ones by their content.  A null
    role or text is empty, turns without a ``conv_id`` are left out, repeated
    rows are turns of their own, and other columns are not read.
    ``conversations`` may name, by ``conv_id``, conversations that have no turn.

    Columns: ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``,
    the smallest member of the node one turn shorter; ``n_convs``, the number
    of members; ``n_children``; ``n_leaves``, nodes without children at or
    below the node; ``saved_tokens``, the words that need not be processed
    again at or below it when shared turns are processed once; and
    ``ends_sha256`` over the ids of the members that end there, in ascending
    order.  Without conversations there are no nodes.
    """
    chains = _chains(_blocks(turns, block), block)
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    lengths = chains.where("last = length").select("conv_id", "length", "all_words")
    root = known.dropna().distinct().join(lengths, "conv_id", "left").select(
        "conv_id", F.coalesce("length", F.lit(0)).alias("length"), F.coalesce("all_words", F.lit(0)).alias("all_words"), F.lit(0).alias("first"), F.lit(0).alias("last"),
        F.lit("").alias("parent"), _node(F.lit(0), F.lit(0), F.lit(0)).alias("node"), F.lit(0).alias("words_before"), F.array(F.lit(0)).alias("words"),
    )
    members = stored(chains.unionByName(root), "trie-members")

    smallest = stored(members.groupBy("node").agg(
        F.min("conv_id").alias("owner"), F.min("first").alias("first"), F.min("words_before").alias("shared"), (F.max("length") == F.max("last")).alias("childless")
    ), "trie-nodes")
    # Where a conversation becomes the smallest, how many words it shares until then, and whether its end is a leaf.
    owned = smallest.groupBy(F.col("owner").alias("conv_id")).agg(F.min("first").alias("own_from"), F.min("shared").alias("shared"), F.max("childless").cast("int").alias("leaf"))
    facts = stored(owned, "trie-owners")
    joined = with_parent(members, facts, "conv_id", "left").withColumn("own_from", F.coalesce("own_from", F.col("length") + 1))
    shares_on = F.col("own_from") > F.col("last")
    totals = joined.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("parent").alias("parent"), F.min("first").alias("first"), F.min("last").alias("last"),
        F.min("words_before").alias("words_before"), F.first("words").alias("words"),
        F.count_if((F.col("own_from") <= F.col("last") + 1) & (F.col("length") > F.col("last"))).alias("children"),
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
        F.coalesce(F.sum(F.when(shares_on, F.coalesce("shared", "all_words"))), F.lit(0)).alias("shared"),
    )
    parents = smallest.select(F.col("node").alias("parent"), F.col("owner").alias("parent_owner"))
    ends = ends_digests(members.where("last = length").select("node", "conv_id"))
    linked = with_parent(with_parent(totals, parents, "parent", "left"), ends, "node", "left")

    nodes = linked.select("*", F.posexplode("words").alias("at", "__words"))
    is_last = F.col("first") + F.col("at") == F.col("last")
    words_above = F.aggregate(F.slice("words", F.lit(1), F.col("at")), F.col("words_before"), lambda a, b: a + b)
    return nodes.select(
        "conv_id", (F.col("first") + F.col("at")).cast("long").alias("depth"), F.when(F.col("at") == 0, F.col("parent_owner")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs", F.when(is_last, F.col("children")).otherwise(1).cast("long").alias("n_children"), F.col("n_leaves").cast("long").alias("n_leaves"),
        (F.col("shared") - (F.col("n_convs") - 1) * words_above).cast("long").alias("saved_tokens"), F.coalesce(F.when(is_last, F.col("ends_sha256")), F.lit(NO_ENDS)).alias("ends_sha256"),
    )


def ends_digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: SHA-256 over the comma-joined ids of each node, in ascending order.

    A node may have any number of ids, and SHA-256 must see them in order.  The
    ids are sorted over all tasks and joined to long pieces of text there; the
    last step only reads pieces one after another, and holds one at a time.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
            starts = [n for n, node in enumerate(nodes) if n == 0 or node != nodes[n - 1]]
            pieces = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)])]
            yield pa.RecordBatch.from_pydict({"node": pa.array([nodes[n] for n in starts], pa.string()), "first": pa.array([ids[n] for n in starts], pa.int64()), "ids": pa.array(pieces, pa.string())})

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == current:
                    digest.update(b",")
                else:
                    if current is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = node, hashlib.sha256()
                digest.update(ids.encode())
            yield _digests(done)
        if current is not None:
            yield _digests([(current, digest.hexdigest())])

    order = ("node", "conv_id")
    pieces = ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(joined, "node string, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(hashed, "node string, ends_sha256 string")


def _digests(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], pa.string()) for n in (0, 1)], ["node", "ends_sha256"])
