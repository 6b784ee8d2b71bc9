"""Near-duplicate documents by SimHash and a binary trie self-join.

Word shingles are hashed into one 64-bit fingerprint per text.  Fingerprints
form a binary trie, which is joined with itself: pairs of nodes are followed
down together, adding up the bits in which they differ, and a pair is given up
as soon as it differs in more bits than allowed.

To spread the trie over the cluster, its bits are also read from three other
starting points.  Two fingerprints within ``max_bits`` = 3 agree in at least
one of four 16-bit blocks, so for one of the four readings their paths share
the first 16 levels, and every subtree below level 16 is searched on its own.
Subtrees that are still large are cut again into pairs of smaller ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.components import connected_components
from shoplake.llm.functions import text_function
from shoplake.session import stage

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BLOCKS, BLOCK_BITS = 4, 16
# Fingerprints that a subtree may hold before it is cut further.
SUBTREE_SIZE = 50_000
# Node pairs followed at once.
FRONT = 1 << 17


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if more than half of its shingles' hashes set it.

    A-Z count as lower case; words end at ASCII white space.  A text with fewer
    words than a shingle is one shingle, and one without words hashes to 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    else:
        shingles = [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], ">u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 4096):
        block = hashes[part:part + 4096]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint_of(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit number."""
    def hash_all(texts: pa.Array) -> pa.Array:
        prints = [fingerprint(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(prints, np.uint64).view(np.int64))

    return text_function(hash_all, "bigint")(text)


def close_pairs(prints: np.ndarray, cells: np.ndarray, sides: np.ndarray, depth: int,
                max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all fingerprint pairs within ``max_bits``, found by walking trie nodes in pairs.

    Fingerprints come sorted by cell, side and value.  The fingerprints of a
    cell agree above ``depth``.  Side 0 is a subtree to be joined with itself,
    sides 1 and 2 of one cell are two subtrees to be joined with each other.
    """
    if not len(prints):
        return
    runs = np.flatnonzero(np.append(True, (cells[1:] != cells[:-1]) | (sides[1:] != sides[:-1])))
    ends = np.append(runs[1:], len(prints))
    own = np.flatnonzero(sides[runs] == 0)
    left = np.flatnonzero(cells[runs[1:]] == cells[runs[:-1]])
    a, b = np.append(own, left), np.append(own, left + 1)
    ones: dict[int, np.ndarray] = {}
    stack = [(depth, np.stack([runs[a], ends[a], runs[b], ends[b]]))]
    while stack:
        level, nodes = stack.pop()
        few = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2]) <= 16
        if few.any():
            i, j = _leaf_pairs(*nodes[:, few])
            close = np.bitwise_count(prints[i] ^ prints[j]) <= max_bits
            yield i[close], j[close]
            nodes = nodes[:, ~few]
        if not nodes.shape[1]:
            continue
        if level not in ones:
            bit = (prints >> np.uint64(63 - level)) & np.uint64(1)
            ones[level] = np.append(0, np.cumsum(bit, dtype=np.int64))
        count = ones[level]
        a0, a1, b0, b1 = nodes
        am, bm = a1 - (count[a1] - count[a0]), b1 - (count[b1] - count[b0])
        below = np.concatenate([
            np.stack([a0, am, b0, bm]), np.stack([am, a1, bm, b1]), np.stack([a0, am, bm, b1]),
            np.stack([am, a1, b0, bm])[:, a0 != b0]], axis=1)
        below = below[:, (below[0] < below[1]) & (below[2] < below[3])]
        # All that lies below a node shares the path to it.
        path = np.uint64((1 << 64) - (1 << (63 - level)))
        differ = np.bitwise_count((prints[below[0]] ^ prints[below[2]]) & path)
        below = below[:, differ <= max_bits]
        for part in range(0, below.shape[1], FRONT):
            stack.append((level + 1, below[:, part:part + FRONT]))


def _leaf_pairs(a0: np.ndarray, a1: np.ndarray, b0: np.ndarray, b1: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = b1 - b0
    count = (a1 - a0) * width
    node = np.repeat(np.arange(len(a0)), count)
    nth = np.arange(len(node)) - np.repeat(np.cumsum(count) - count, count)
    i, j = a0[node] + nth // width[node], b0[node] + nth % width[node]
    once = (i < j) | (a0 != b0)[node]
    return i[once], j[once]


def close_fingerprints(prints: DataFrame, column: str = "print", max_bits: int = MAX_BITS,
                       subtree_size: int = SUBTREE_SIZE) -> DataFrame:
    """All pairs ``a``, ``b`` of different fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` must hold each fingerprint once.  ``max_bits`` is at most 3.
    """
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must be 0 to {BLOCKS - 1}")
    turned = prints.select(F.col(column).alias("print")).where(F.col("print").isNotNull()).select(
        F.posexplode(F.array(*[F.col("print") if not k else F.expr(
            f"shiftleft(print, {k * BLOCK_BITS}) | shiftrightunsigned(print, {64 - k * BLOCK_BITS})")
            for k in range(BLOCKS)])).alias("turn", "bits"))
    turned = turned.withColumn("block", F.shiftrightunsigned("bits", 64 - BLOCK_BITS))
    # Extra levels by which to cut a large subtree, by how often it must be halved.
    sizes = stage(turned.groupBy("turn", "block").agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") > subtree_size)
                  .select("turn", "block", F.least(F.lit(12), F.ceil(F.log2(F.col("n") / subtree_size)) + 2)
                          .cast("int").alias("cut")), "large-subtrees")
    cells = turned.join(sizes, ["turn", "block"], "left").withColumn("cut", F.coalesce("cut", F.lit(0)))
    own = F.expr(f"shiftrightunsigned(shiftrightunsigned(shiftleft(bits, {BLOCK_BITS}), 63 - cut), 1)")
    near = F.expr(f"filter(sequence(0L, shiftleft(1L, cut) - 1), m -> bit_count(m) <= {max_bits})")
    cells = cells.withColumn("own", own).withColumn("flip", F.explode(near)).withColumn(
        "partner", F.col("own").bitwiseXOR(F.col("flip")))
    cells = cells.select(
        F.expr("shiftleft(CAST(turn AS BIGINT), 40) + shiftleft(block, 24) "
               "+ shiftleft(least(own, partner), 12) + greatest(own, partner)").alias("cell"),
        F.expr("CASE WHEN own = partner THEN 0 WHEN own < partner THEN 1 ELSE 2 END").alias("side"), "bits")
    # Negative numbers are the fingerprints that start with a set bit.
    cells = cells.repartition("cell").sortWithinPartitions("cell", "side", F.expr("bits < 0"), "bits")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                rows = pa.Table.from_batches([batch])
                held = pa.concat_tables([held, rows]) if held else rows
                cell = held["cell"].to_numpy()
                last = int(np.searchsorted(cell, cell[-1]))
                yield from _links(held.slice(0, last), max_bits)
                held = held.slice(last)
        if held:
            yield from _links(held, max_bits)

    return cells.mapInArrow(search, "a bigint, b bigint")


def _links(rows: pa.Table, max_bits: int) -> Iterator[pa.RecordBatch]:
    cells, bits = rows["cell"].to_numpy(), rows["bits"].to_numpy().view(np.uint64)
    turn = (cells >> 40).astype(np.uint64)
    for i, j in close_pairs(bits, cells, rows["side"].to_numpy(), BLOCK_BITS, max_bits):
        shift = turn[i] * np.uint64(BLOCK_BITS)
        a, b = ((x >> shift) | (x << (np.uint64(64) - shift) % np.uint64(64)) for x in (bits[i], bits[j]))
        # A pair that agrees in several blocks is reported for the first of them only.
        earlier = np.zeros(len(a), bool)
        for k in range(BLOCKS - 1):
            block = (a ^ b) >> np.uint64(64 - BLOCK_BITS * (k + 1)) & np.uint64((1 << BLOCK_BITS) - 1)
            earlier |= (block == 0) & (turn[i] > k)
        if not earlier.all():
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[~earlier].view(np.int64)) for x in (a, b)], ["a", "b"])


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``print``, ``root`` and ``component_id`` of every document.

    The component is the smallest ``doc_id`` that can be reached over links
    between fingerprints within ``max_bits``, the document's own included.
    ``root`` is one fingerprint of the component; it tells components apart
    where documents with different texts share an id.
    Texts without words share fingerprint 0.  Copies meet as one fingerprint,
    so a text repeated thousands of times costs no more than one.  Documents
    without an id keep their row; their component is NULL only if no document
    in it has an id.
    """
    rows = stage(docs.select(F.col(doc_id).alias("doc_id"),
                             fingerprint_of(F.col(text), shingle_words).alias("print")), "fingerprints")
    prints = stage(rows.groupBy("print").agg(F.min("doc_id").alias("least")), "fingerprints")
    groups = connected_components(close_fingerprints(prints, max_bits=max_bits))
    linked = prints.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print"))
    ids = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    named = linked.join(ids, "root").select("print", "root", "component_id")
    return rows.join(named, "print").select("doc_id", "print", "root", "component_id")


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
