"""Near-duplicates by SimHash: fingerprints that differ in a few bits are linked.

Only distinct fingerprints are compared. Two that differ in at most ``d`` of
64 bits agree in two of ``d + 2`` blocks, so each pair meets among the
fingerprints that agree in two blocks. There, the fingerprints form a binary
trie that is joined with itself: pairs of nodes are followed downwards
together, adding up differing bits, and dropped above ``d``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomflow.llm.components import connected_components
from roomflow.llm.workspace import Workspace

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Fingerprints joined at once in a task; larger groups are split by more bits.
MAX_GROUP = 2000
# Groups are split this often; what is still larger then is joined as it is.
MAX_SPLITS = 2
_HASHES_AT_ONCE = 1 << 15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text: per bit, whether over half the shingles' hashes have it set.

    Words are what ASCII white space separates, with A-Z in lower case. Fewer
    words than a shingle are one shingle; no words give zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    total = len(words) - size + 1
    counts = np.zeros(BITS, np.int64)
    while (part := np.fromiter(islice(hashes, _HASHES_AT_ONCE), "<u8")).size:
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash fingerprints as signed 64-bit integers; a null text counts as empty."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        values = (simhash(t or b"", shingle_words) for t in texts.cast(pa.binary()).to_pylist())
        return pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    return of(text)


def _pieces(bits: list[int], n: int) -> list[int]:
    """The bits dealt into ``n`` masks of nearly equal width."""
    return [sum(1 << b for b in part.tolist()) for part in np.array_split(np.array(bits, dtype=object), n)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _first_masks(distance: int) -> list[int]:
    return [a | b for a, b in combinations(_pieces(list(range(BITS)), distance + 2), 2)]


def _finer_masks(mask: int, distance: int) -> list[int]:
    """Masks that also hold one of ``distance + 1`` pieces of the remaining bits: near fingerprints agree in one of these."""
    return [mask | piece for piece in _pieces([b for b in range(BITS) if not mask >> b & 1], distance + 1)]


def _keyed(prints: DataFrame, masks: list[int]) -> DataFrame:
    mask = F.explode(F.array(*[F.lit(_signed(m)).cast("long") for m in masks]))
    return prints.select("print", mask.alias("mask")).withColumn("key", F.col("print").bitwiseAND(F.col("mask")))


def trie_pairs(prints: np.ndarray, starts: np.ndarray, ends: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs at most ``distance`` bits apart within sorted ranges of distinct fingerprints.

    A trie node is the range of fingerprints that share its leading bits, and
    all node pairs of one depth are followed at once.
    """
    a, b, x, y, apart = starts, ends, starts, ends, np.zeros(len(starts), np.int8)
    for bit in range(BITS - 1, -1, -1):
        ones = np.concatenate(([0], np.cumsum(prints >> np.uint64(bit) & np.uint64(1), dtype=np.int64)))
        m, n = b - (ones[b] - ones[a]), y - (ones[y] - ones[x])
        other = a != x
        # Both to 0, both to 1, apart, and apart the other way for two different nodes.
        a, b, x, y, apart, keep = (
            np.concatenate(parts)
            for parts in (
                (a, m, a, m),
                (m, b, m, b),
                (x, n, n, x),
                (n, y, y, n),
                (apart, apart, apart + 1, apart + 1),
                (other | (m - a > 1), other | (b - m > 1), np.ones_like(other), other),
            )
        )
        keep &= (b > a) & (y > x) & (apart <= distance)
        a, b, x, y, apart = a[keep], b[keep], x[keep], y[keep], apart[keep]
    return a, x


def _spanning(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions the smallest position that the pairs connect it with."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _links_within_groups(distance: int):
    def links(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for mask, key, prints in _whole_groups(rows):
            change = np.flatnonzero((mask[1:] != mask[:-1]) | (key[1:] != key[:-1])) + 1
            starts, ends = np.concatenate(([0], change)), np.concatenate((change, [len(key)]))
            several = ends - starts > 1
            starts, ends = starts[several], ends[several]
            # As many groups at once as have a bounded number of pairs.
            part = np.cumsum((ends - starts) ** 2) // MAX_GROUP**2
            for p in np.unique(part):
                a, b = trie_pairs(prints, starts[part == p], ends[part == p], distance)
                if len(a):
                    places, back = np.unique(np.concatenate((a, b)), return_inverse=True)
                    root = places[_spanning(len(places), back[: len(a)], back[len(a) :])]
                    held = [prints[places], prints[root]]
                    linked = held[0] != held[1]
                    yield pa.RecordBatch.from_arrays([pa.array(h[linked].view(np.int64)) for h in held], ["a", "b"])

    return links


def _whole_groups(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Columns mask, key and print (unsigned, sorted in each group), cut only between groups."""
    rest = [np.array([], np.int64)] * 3
    for batch in rows:
        mask, key, prints = (np.concatenate((r, batch[c].to_numpy())) for r, c in zip(rest, ("mask", "key", "print")))
        same = (mask == mask[-1]) & (key == key[-1]) if len(key) else np.array([], bool)
        cut = len(same) - int(same.sum())
        rest = [mask[cut:], key[cut:], prints[cut:]]
        if cut:
            yield _sorted(mask[:cut], key[:cut], prints[:cut])
    if len(rest[0]):
        yield _sorted(*rest)


def _sorted(mask: np.ndarray, key: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    unsigned = prints.view(np.uint64)
    order = np.lexsort((unsigned, key, mask))
    return mask[order], key[order], unsigned[order]


def near_links(prints: DataFrame, space: Workspace, distance: int = MAX_DISTANCE, max_group: int = MAX_GROUP) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``distance`` bits apart.

    ``prints`` holds each fingerprint once, in the column ``print``. Instead
    of every near pair, each group gives the links of a spanning tree.
    """
    masks, links = _first_masks(distance), None
    pending = _keyed(prints, masks)
    for level in range(MAX_SPLITS + 1):
        large = space.keep(pending.groupBy("mask", "key").count().where(F.col("count") > max_group).drop("count"), f"large{level}")
        whole = level == MAX_SPLITS or large.isEmpty()
        groups = pending if whole else pending.join(large, ["mask", "key"], "left_anti")
        found = groups.repartition("mask", "key").sortWithinPartitions("mask", "key").mapInArrow(_links_within_groups(distance), "a bigint, b bigint")
        links = found if links is None else links.unionByName(found)
        if whole:
            return links
        finer = {m: _finer_masks(m, distance) for m in masks}
        masks = sorted({f for fs in finer.values() for f in fs})
        table = F.create_map(*[x for m, fs in finer.items() for x in (F.lit(_signed(m)).cast("long"), F.array(*[F.lit(_signed(f)).cast("long") for f in fs]))])
        pending = pending.join(large, ["mask", "key"], "left_semi").select("print", F.explode(table[F.col("mask")]).alias("mask")).distinct()
        pending = space.keep(pending.withColumn("key", F.col("print").bitwiseAND(F.col("mask"))), f"pending{level}")
    return links


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_group: int = MAX_GROUP,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id`` (the smallest id in the group, its own if alone).

    Texts without words, null ones included, share the fingerprint zero and
    are linked like any other. Rows with a null id are grouped too, but a null
    never names a group unless all its ids are null.
    """
    space = Workspace(docs.sparkSession, "near-dedup")
    prints = space.keep(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle_words).alias("print")), "prints")
    distinct = space.keep(prints.groupBy("print").agg(F.min("id").alias("first_id")), "distinct")
    components = connected_components(near_links(distinct, space, max_distance, max_group), space)
    rooted = distinct.join(components, F.col("print") == F.col("node"), "left").select("print", "first_id", F.coalesce("root", "print").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = space.keep(rooted.join(named, "root").select("print", "component_id"), "named")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return prints.join(named, "print").select(F.col("id").alias(id_col), digits, "component_id")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents without near-duplicates: of each group the row with the smallest id stays."""
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_distance)
    extra = groups.where(~F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("_extra")).distinct()
    return docs.join(extra, F.col(id_col).eqNullSafe(F.col("_extra")), "left_anti")
