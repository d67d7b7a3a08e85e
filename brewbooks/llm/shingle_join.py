"""Similarity self-join of texts on word shingles, by prefix filters under several token orders.

Two texts whose shingle sets have a Jaccard similarity of at least t share a token among the first
``n - ceil(t * n) + 1`` of their n tokens, whatever global order the tokens are put in. The join uses
that three times:

1. An order that starts with the tokens found in one text only. A text whose prefix holds nothing else
   links with nothing. This needs no more than each token's "seen elsewhere" flag, so most texts end here.
2. Orders by document frequency whose ties are broken by different hashes. Texts are candidates only if
   prefix tokens tie them together under every one of these orders.
3. Candidates are compared exactly, on their whole sets, in bounded blocks.

Sets are never paired up before step 3, and equal sets enter it once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewbooks.llm.components import connected_components
from brewbooks.llm.scratch import Scratch
from brewbooks.llm.texts import slices
from brewbooks.llm.texts import small_batches as _small_batches

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)
_OWNER_BITS = 24
#: Text handled at once in a task.
_SLICE_BYTES = 4 << 20


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's `size`-word shingles.

    Words are what ASCII white space separates, with A-Z in lower case. Fewer words than `size` make
    one shingle; a text without words, or null, makes none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(hashes.tobytes(), seed=len(words))], np.uint64)
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        mixed = (mixed ^ (hashes[k : k + len(mixed)] * _MIX[k % 5])) * _MIX[(k + 1) % 5]
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def _pack(values: np.ndarray) -> bytes:
    """Compressed 64-bit integers, one byte plane after the other, so that high zero bytes cost nothing."""
    return zstandard.ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(np.int64)


def _tokens_by_bucket(buckets: int, size: int):
    """Per batch of texts: each text's number of tokens, and the batch's tokens cut into hash ranges.

    A token that several texts of the batch hold is sent once, as `seen`; only a token with a single
    owner travels with its doc_id. So a token found everywhere costs a row per batch, not per text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES, 4096):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            sets = [shingles(t.as_py(), size) for t in batch.column(1)]
            sizes = np.array([len(s) for s in sets], np.int64)
            owners = np.repeat(np.arange(len(sets), dtype=np.uint64), sizes)
            keys = np.concatenate([*sets, np.empty(0, np.uint64)]) >> np.uint64(_OWNER_BITS) << np.uint64(_OWNER_BITS)
            keys |= owners
            keys.sort()
            tokens, owners = (keys >> np.uint64(_OWNER_BITS)).astype(np.int64), keys & np.uint64((1 << _OWNER_BITS) - 1)
            first = np.diff(tokens, prepend=-1) != 0
            alone = first & np.append(first[1:], True)
            shared = np.bincount(owners[~alone].astype(np.int64), minlength=len(sets))
            rows = [(int(i) % buckets, _pack(ids), _pack(sizes), _pack(shared), None, None, None) for i in ids[:1]]
            single, owner, seen = tokens[alone], ids[owners[alone].astype(np.int64)], tokens[first & ~alone]
            edges = np.arange(buckets + 1) * (1 << (64 - _OWNER_BITS)) // buckets
            cut, cut_seen = np.searchsorted(single, edges), np.searchsorted(seen, edges)
            for b in range(buckets):
                a, z, c, y = cut[b], cut[b + 1], cut_seen[b], cut_seen[b + 1]
                if z > a or y > c:
                    rows.append((b, None, None, None, _pack(np.diff(single[a:z], prepend=0)), _pack(owner[a:z]), _pack(np.diff(seen[c:y], prepend=0))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int32(), *[pa.binary()] * 6], strict=True)],
                ["bucket", "ids", "sizes", "shared", "tokens", "owners", "seen"],
            ) if rows else pa.RecordBatch.from_pylist([], schema=_BUCKET_ARROW)

    return run


_BUCKET_SCHEMA = "bucket int, ids binary, sizes binary, shared binary, tokens binary, owners binary, seen binary"
_BUCKET_ARROW = pa.schema([("bucket", pa.int32()), *[(n, pa.binary()) for n in ("ids", "sizes", "shared", "tokens", "owners", "seen")]])
_PACKED_COUNTS = pa.schema([("ids_range", pa.int32()), *[(n, pa.binary()) for n in ("doc_ids", "n_rows", "n_shingles", "n_shared")]])


def _shared_counts(buckets: int):
    """Which tokens of a hash range are found in several texts, summed per owner.

    The owners' counts leave packed by doc_id range, a row per range, so the rows of a text don't
    multiply with the number of token ranges.
    """

    def run(table: pa.Table) -> pa.Table:
        parts = []
        for r in table.select(["ids", "sizes", "shared"]).to_pylist():
            if r["ids"]:
                ids = _unpack(r["ids"])
                parts.append((ids, np.ones(len(ids), np.int64), _unpack(r["sizes"]), _unpack(r["shared"])))
        sent = [r for r in table.select(["tokens", "owners", "seen"]).to_pylist() if r["tokens"] is not None]
        if sent:
            tokens = np.concatenate([np.cumsum(_unpack(r["tokens"])) for r in sent])
            owners = np.concatenate([_unpack(r["owners"]) for r in sent])
            seen = np.concatenate([np.cumsum(_unpack(r["seen"])) for r in sent])
            order = np.argsort(tokens)
            tokens, owners = tokens[order], owners[order]
            first = np.diff(tokens, prepend=-1) != 0
            repeated = ~(first & np.append(first[1:], True)) | np.isin(tokens, seen)
            ids, counts = np.unique(owners[repeated], return_counts=True)
            none = np.zeros(len(ids), np.int64)
            parts.append((ids, none, none, counts))
        ids, *counts = [np.concatenate(c) for c in zip(*parts, strict=True)]
        target = (ids.astype(np.uint64) * _MIX[0] >> np.uint64(33)).astype(np.int64) % buckets
        order = np.argsort(target, kind="stable")
        cuts = np.searchsorted(target[order], np.arange(buckets + 1))
        rows = [
            (b, *(_pack(c[order[cuts[b] : cuts[b + 1]]]) for c in (ids, *counts)))
            for b in np.flatnonzero(np.diff(cuts)).tolist()
        ]
        return pa.Table.from_pylist([dict(zip(_PACKED_COUNTS.names, r, strict=True)) for r in rows], schema=_PACKED_COUNTS)

    return run


def _summed_counts(table: pa.Table) -> pa.Table:
    columns = [np.concatenate([_unpack(v.as_py()) for v in table[c]]) for c in _PACKED_COUNTS.names[1:]]
    ids, at = np.unique(columns[0], return_inverse=True)
    sums = [np.zeros(len(ids), np.int64) for _ in columns[1:]]
    for total, values in zip(sums, columns[1:], strict=True):
        np.add.at(total, at, values)
    return pa.table([pa.array(c, pa.int64()) for c in (ids, *sums)], ["doc_id", "n_rows", "n_shingles", "n_shared"])


def _shingle_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", _SLICE_BYTES, 512):
            sets = [shingles(t.as_py(), size).view(np.int64) for t in part.column(1)]
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*sets, np.empty(0, np.int64)]))),
                ],
                ["doc_id", "n_shingles", "same", "tokens"],
            )

    return run


def _linked_in_block(percent: int):
    """Spanning links among the texts of one block: every text with the smallest doc_id it reaches there."""

    def run(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        sets = [np.asarray(t.values if hasattr(t, "values") else t.as_py(), np.int64) for t in table["tokens"]]
        sizes = np.array([len(s) for s in sets], np.int64)
        owners = np.repeat(np.arange(len(sets)), sizes)
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(codes, kind="stable")
        by_token, starts = owners[order], np.searchsorted(codes[order], np.arange(codes.max() + 2))
        ends, at = np.cumsum(sizes), list(range(len(sets)))

        def root(x: int) -> int:
            while at[x] != x:
                at[x] = at[at[x]]
                x = at[x]
            return x

        for x in range(len(sets)):
            mine = codes[ends[x] - sizes[x] : ends[x]]
            lengths = starts[mine + 1] - starts[mine]
            spots = np.repeat(starts[mine] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            common = np.bincount(by_token[spots], minlength=len(sets))
            for y in np.flatnonzero(100 * common >= percent * (sizes[x] + sizes - common)):
                a, b = root(x), root(int(y))
                if a != b:
                    at[a] = b
        roots = np.array([root(x) for x in range(len(sets))])
        least = np.full(len(sets), np.iinfo(np.int64).max)
        np.minimum.at(least, roots, ids)
        return pa.table({"a": pa.array(ids, pa.int64()), "b": pa.array(least[roots], pa.int64())})

    return run


def near_duplicate_classes(
    docs: DataFrame, *, size: int = 5, percent: int = 80, orders: int = 3, block: int = 2048, block_tokens: int = 2_000_000
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs` (doc_id, text; other columns are ignored).

    Texts link when ``100 * |A & B| >= percent * |A | B|`` for their sets of `size`-word shingles;
    component_id is the smallest doc_id that links reach. Texts without words link with nothing. Rows
    that repeat a doc_id count as one vertex of the graph and keep a row each. A row without doc_id
    keeps its count, has no component and links with nothing. `block` and `block_tokens` bound the texts
    compared in one task and their shingles: a larger set of candidates is compared by pairs of blocks.
    """
    with _small_batches(docs.sparkSession):
        return _classes(docs, size, percent, orders, (block, block_tokens))


def _classes(docs: DataFrame, size: int, percent: int, orders: int, bounds: tuple[int, int]) -> DataFrame:
    spark = docs.sparkSession
    scratch = Scratch(spark, "shingle-join")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    keyed = docs.where("doc_id IS NOT NULL")
    buckets = 4 * max(2, keyed.rdd.getNumPartitions())
    counts = scratch.table(
        keyed.mapInArrow(_tokens_by_bucket(buckets, size), _BUCKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_shared_counts(buckets), "ids_range int, doc_ids binary, n_rows binary, n_shingles binary, n_shared binary")
        .groupBy("ids_range")
        .applyInArrow(_summed_counts, "doc_id long, n_rows long, n_shingles long, n_shared long"),
        "counts",
    )
    #: The most tokens that a text may lack in a text it links with.
    spare = f"n_shingles - (({percent} * n_shingles + 99) div 100)"
    lonely = f"n_rows = 1 AND n_shingles - n_shared > {spare}"
    may_link = counts.where(f"NOT ({lonely}) AND n_shingles > 0 OR n_rows > 1").select("doc_id")
    rows_schema = "doc_id long, n_shingles long, same binary, tokens array<long>"
    sets = scratch.table(keyed.join(may_link.hint("merge"), "doc_id", "left_semi").mapInArrow(_shingle_rows(size), rows_schema), "sets")

    distinct = scratch.table(
        sets.where("n_shingles > 0").groupBy("same").agg(F.min("doc_id").alias("doc_id"), F.first("tokens").alias("tokens")),
        "distinct",
    )
    groups = _candidate_groups(distinct, spare, orders, bounds, scratch)
    pairs = (
        distinct.join(groups, "same")
        .withColumn("own", F.expr("int(pmod(xxhash64(same), blocks))"))
        .withColumn("other", F.explode(F.expr(f"IF(blocks = 1, array(0), filter(sequence(0, blocks - 1), b -> b <> own))")))
        .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id", "tokens")
    )
    links = pairs.groupBy("key", "i", "j").applyInArrow(_linked_in_block(percent), "a long, b long")
    links = links.unionByName(
        sets.where("n_shingles > 0").join(distinct.select("same", F.col("doc_id").alias("b")), "same").selectExpr("doc_id AS a", "b")
    )
    components = connected_components(links.select(F.lit(0).alias("part"), "a", "b"), scratch)
    linked = sets.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").selectExpr(
        "doc_id", "n_shingles", "IF(n_shingles = 0, doc_id, coalesce(component, doc_id)) AS component_id"
    )
    alone = counts.join(may_link, "doc_id", "left_anti").selectExpr("doc_id", "n_shingles", "doc_id AS component_id")
    unkeyed = docs.where("doc_id IS NULL").mapInArrow(_shingle_rows(size), rows_schema)
    return alone.unionByName(linked).unionByName(unkeyed.selectExpr("doc_id", "n_shingles", "doc_id AS component_id"))


def _candidate_groups(distinct: DataFrame, spare: str, orders: int, bounds: tuple[int, int], scratch: Scratch) -> DataFrame:
    """(same, key, blocks): sets that prefix tokens tie together under every order share `key`."""
    tokens = distinct.select("same", F.explode("tokens").alias("token"))
    frequency = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    ranked = (
        tokens.join(frequency, "token")
        .groupBy("same")
        .agg(F.collect_list(F.struct("df", "token")).alias("common"))
        .join(distinct.select("same", F.size("tokens").cast("long").alias("n_shingles")), "same")
        .withColumn("take", F.expr(f"int({spare} + 1 - (n_shingles - size(common)))"))
        .where("take > 0")
    )
    prefixes = scratch.table(
        ranked.select(F.expr("xxhash64(same)").alias("node"), "common", "take", F.explode(F.sequence(F.lit(1), F.lit(orders))).alias("part"))
        .select(
            "part",
            "node",
            F.explode(
                F.expr("slice(array_sort(transform(common, c -> struct(c.df, xxhash64(c.token, part) AS h, c.token))), 1, take)")
            ).alias("c"),
        )
        .select("part", "node", "c.token"),
        "prefixes",
    )
    leaders = prefixes.groupBy("part", "token").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    ties = prefixes.join(leaders, ["part", "token"]).selectExpr("part", "a", "node AS b")
    tied = connected_components(ties, scratch)
    # a component's smallest node is not listed as a node itself
    tied = tied.union(tied.select("part", F.col("component").alias("node"), "component").distinct())
    keys = (
        tied.groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("part", "component"))).alias("key"))
        .where(F.size("key") == orders)
    )
    sets = distinct.select("same", F.expr("xxhash64(same)").alias("node"), F.size("tokens").alias("size"))
    keyed = scratch.table(sets.join(keys, "node").select("same", "size", F.expr("xxhash64(key)").alias("key")), "keyed")
    blocks = f"int(greatest(ceil(count(*) / {bounds[0]}), ceil(sum(size) / {bounds[1]})))"
    groups = keyed.groupBy("key").agg(F.expr(blocks).alias("blocks"), F.count("*").alias("n")).where("n > 1")
    return keyed.join(groups, "key").select("same", "key", "blocks")
