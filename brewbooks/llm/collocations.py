"""Collocations: phrases of up to four words that occur together far more often than apart.

Counts come from a weighted de Bruijn graph per language. Its edges are four-word phrases, each leading
from its first three words to its last three, with the number of places that say them. Every place in a
text adds to one edge only. Near the end of a piece of text there is no fourth word, so the shorter rest
is counted as an end there. How often a shorter phrase occurs is then the flow out of its node: all edges
that begin with it, and the pieces that end with it.

Words found fewer than `least` times can't be part of a phrase that often, so a piece also ends at them.

Edges travel packed: a row holds all edges of one slice of texts that leave one range of nodes.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewbooks.llm.scratch import Scratch
from brewbooks.llm.texts import as_bytes, slices

#: Lower-cases A-Z, makes a tab a space, and ends a piece at punctuation and line breaks.
_PIECES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"." * 10)
_SLICE_BYTES = 4 << 20
#: Bits of the table of frequent words, a fixed 8 MB.
_SIEVE_BITS = 1 << 26


class _Numbers(dict):
    """Numbers words in the order they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Per slice and language: the distinct words, and the text as their numbers; number 0 ends a piece."""
    for batch in slices(batches, "text", _SLICE_BYTES):
        texts = defaultdict(list)
        for lang, text in zip(batch.column("lang").to_pylist(), as_bytes(batch.column("text")), strict=True):
            texts[lang].append(text.translate(_PIECES))
        for lang, parts in texts.items():
            numbers = _Numbers({b".": 0})
            words = b".".join(parts).replace(b".", b" . ").split()
            said = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
            yield lang, list(numbers), said


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words, said in _numbered(batches):
        counts = np.bincount(said, minlength=len(words))[1:]
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array([lang] * len(counts), pa.string()), "word": pa.array(words[1:], pa.binary()).cast(pa.string()), "n": pa.array(counts, pa.int64())}
        )


def _sieve(words: DataFrame) -> bytes:
    """A bit for each frequent word's hash, in a table of fixed size: no frequent word is missed, and few others pass."""
    slot = f"crc32(concat(lang, ' ', word)) % {_SIEVE_BITS} + 1"
    rows = words.selectExpr(f"{slot} AS slot").groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )
    table = bytearray(_SIEVE_BITS // 8)
    for part, bits in rows.collect():
        table[(part - 1) * len(bits) : part * len(bits)] = bits
    return bytes(table)


def _joined(texts: pa.Array, starts: np.ndarray) -> list[bytes]:
    """The texts from each start to the next, as lines. No text holds a line break."""
    lines = pa.ListArray.from_arrays(pa.array(np.append(starts, len(texts)), pa.int32()), texts)
    return pc.binary_join(lines, b"\n").to_pylist()


def _packed(lang: str, target: np.ndarray, texts: list[pa.Array], counts: list[np.ndarray]) -> Iterator[tuple]:
    """A row per target: the language, the target, and the texts and counts that go there."""
    pack = zstandard.ZstdCompressor(level=1).compress
    order = np.argsort(target, kind="stable")
    starts = np.flatnonzero(np.diff(target[order], prepend=-1))
    lines = [map(pack, _joined(t.take(pa.array(order)), starts)) for t in texts]
    numbers = [(pack(part.tobytes()) for part in np.split(c[order].astype("<i8"), starts[1:])) for c in counts]
    return zip([lang] * len(starts), target[order][starts].tolist(), *lines, *numbers, strict=True)


def _unpacked(table: pa.Table, texts: list[str], counts: list[str]) -> pa.Table:
    unpack = zstandard.ZstdDecompressor().decompress
    columns = {c: pa.array([t for d in table[c].to_pylist() for t in unpack(d).split(b"\n")], pa.binary()).cast(pa.string()) for c in texts}
    return pa.table(columns | {c: np.frombuffer(b"".join(map(unpack, table[c].to_pylist())), "<i8") for c in counts})


_EDGES = "lang string, part int, head binary, tail binary, n binary"
_PHRASES = "lang string, phrase string, words int, n long, onward long"
_FLOW = "part int, head binary, into binary, most binary"


def _edges(sieve: bytes, parts: int):
    """Each slice's edges with their counts, packed by the nodes that they leave.

    An edge is sent as its first two words and what follows them: two words, or less where the piece ends.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = np.frombuffer(sieve, np.uint8)
        for lang, words, said in _numbered(batches):
            key = zlib.crc32(lang.encode() + b" ")
            hashes = np.fromiter((zlib.crc32(w, key) for w in words), np.int64, len(words))
            known = frequent[hashes % _SIEVE_BITS >> 3] >> (hashes & 7) & 1
            known[0] = 0
            kept = np.append(0, np.flatnonzero(known))
            names = pa.array([None, *(words[i] for i in kept[1:])], pa.binary())
            hashes = np.append(0, hashes[kept[1:]])
            at = np.where(known, np.cumsum(known), 0)[said]
            # the word at each place and the three after it, 0 from the end of the piece on
            gram = [at]
            for ahead in range(1, 4):
                gram.append(np.where(gram[-1] > 0, np.append(at[ahead:], np.zeros(min(ahead, len(at)), np.int64)), 0))
            a, b, c, d = (g[gram[1] > 0] for g in gram)
            if not len(a):
                continue
            pairs, pair = np.unique(np.concatenate([a * len(names) + b, c * len(names) + d]), return_inverse=True)
            both, counts = np.unique(pair[: len(a)] * len(pairs) + pair[len(a) :], return_counts=True)
            first, second, head, tail = pairs // len(names), pairs % len(names), both // len(pairs), both % len(pairs)
            text = pc.binary_join_element_wise(names.fill_null(b"").take(pa.array(first)), names.take(pa.array(second)), b" ", null_handling="skip")
            node = (hashes[first[head]] * 31 + hashes[second[head]]) * 31 + hashes[first[tail]]
            rows = _packed(lang, node * 0x9E3779B1 % 0x7FFFFFFF % parts, [text.take(pa.array(head)), text.take(pa.array(tail))], [counts])
            columns = list(zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int32(), *[pa.binary()] * 3], strict=True)], ["lang", "part", "head", "tail", "n"]
            )

    return run


def _frequent(lang: str, phrase: pa.ChunkedArray, words: int, n: pa.ChunkedArray, onward: pa.ChunkedArray | None, least: int) -> pa.Table:
    table = pa.table({"phrase": phrase, "n": n, "onward": onward if onward is not None else pa.nulls(len(n), pa.int64())})
    table = table.filter(pc.field("n") >= least)
    return pa.table(
        {"lang": pa.array([lang] * len(table), pa.string()), "phrase": table["phrase"], "words": pa.array([words] * len(table), pa.int32()), "n": table["n"], "onward": table["onward"]}
    )


def _nodes(least: int, parts: int):
    """Counts of the phrases of four and three words in one range of nodes, and the flow into their first two words.

    Frequent phrases have a row each; the flow is packed by the pairs of words that it belongs to.
    """

    def run(table: pa.Table) -> pa.Table:
        lang = table["lang"][0].as_py()
        edges = _unpacked(table, ["head", "tail"], ["n"]).group_by(["head", "tail"]).aggregate([("n", "sum")])
        goes_on = pc.match_substring(edges["tail"], " ")
        third = pc.list_element(pc.split_pattern(edges["tail"], " ", max_splits=1), 0)
        edges = edges.append_column("third", third).append_column("on", pc.if_else(goes_on, edges["n_sum"], 0))
        nodes = edges.group_by(["head", "third"]).aggregate([("n_sum", "sum"), ("on", "max")]).rename_columns(["head", "third", "n", "onward"])
        ends = pc.equal(nodes["third"], "")
        flow = nodes.append_column("on", pc.if_else(ends, 0, nodes["n"])).group_by("head").aggregate([("n", "sum"), ("on", "max")])
        four, three = edges.filter(goes_on), nodes.filter(pc.invert(ends))
        joined = lambda t, rest: pc.binary_join_element_wise(t["head"], t[rest], " ")
        often = [
            _frequent(lang, joined(four, "tail"), 4, four["n_sum"], None, least),
            _frequent(lang, joined(three, "third"), 3, three["n"], three["onward"], least),
        ]
        heads = flow["head"].combine_chunks().cast(pa.binary())
        target = np.fromiter(map(zlib.crc32, _joined(heads, np.array([0]))[0].split(b"\n")), np.int64, len(heads)) % parts
        rows = list(zip(*_packed(lang, target, [heads], [flow["n_sum"].to_numpy(), flow["on_max"].to_numpy()]), strict=True))
        types = [("lang", pa.string()), ("part", pa.int32()), ("head", pa.binary()), ("into", pa.binary()), ("most", pa.binary())]
        packed = pa.table({name: pa.array(c, t) for c, (name, t) in zip(rows, types, strict=True)})
        return pa.concat_tables([*often, packed], promote_options="default")

    return run


def _pairs(least: int):
    """Counts of the pairs of words in one range, summed from the flow of all nodes."""

    def run(table: pa.Table) -> pa.Table:
        flow = _unpacked(table, ["head"], ["into", "most"]).group_by("head").aggregate([("into", "sum"), ("most", "max")])
        return _frequent(table["lang"][0].as_py(), flow["head"], 2, flow["into_sum"], flow["most_max"], least)

    return run


def collocations(docs: DataFrame, *, least: int = 30, top: int = 2000, merged: int = 80, scale: int = 2_000_000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's `top` phrases of two to four words.

    `docs` has lang and text; other columns are ignored. Texts are lower-cased (A-Z) and cut into pieces at
    ``. , ; : ! ?`` and line breaks, pieces into words at spaces and tabs. A phrase occurs a times, at least
    `least`, and is cut in two where that scores lowest: ``floor(scale * a / (l + r))``, with l and r the
    occurrences of its halves; of equal cuts the first counts. n is the number of words in the language.

    Unary paths of the graph are compacted: where at least `merged` percent of a phrase's occurrences go on,
    or are preceded, by one and the same word, the phrase is only a stretch of the longer one, which stands
    for it. Ties rank by a descending, then by the phrase's bytes. A null language is ``und``; null and empty
    texts have no words; repeated rows count each time; without a phrase the result is empty.
    """
    scratch = Scratch(docs.sparkSession, "collocations")
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    words = scratch.table(
        rows.mapInArrow(_word_counts, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")), "words"
    )
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    sieve = _sieve(words.where(f"n >= {least}"))
    parts = 2 * rows.rdd.getNumPartitions()
    edges = rows.mapInArrow(_edges(sieve, parts), _EDGES)
    nodes = scratch.table(edges.groupBy("lang", "part").applyInArrow(_nodes(least, parts), f"{_PHRASES}, {_FLOW}"), "nodes")
    pairs = nodes.where("part IS NOT NULL").select("lang", "part", "head", "into", "most").groupBy("lang", "part").applyInArrow(_pairs(least), _PHRASES)
    single = words.where(f"n >= {least}").selectExpr("lang", "word AS phrase", "1 AS words", "n", "NULL AS onward")
    often = scratch.table(nodes.where("part IS NULL").select("lang", "phrase", "words", "n", "onward").unionByName(pairs).unionByName(single), "often")

    entered = often.where("words > 2").groupBy("lang", F.expr("substr(phrase, instr(phrase, ' ') + 1)").alias("phrase")).agg(F.max("n").alias("inward"))
    stretch = f"greatest(IF(onward >= {least}, onward, 0), inward, 0) * 100 >= {merged} * n"
    candidates = often.where("words > 1").join(entered, ["lang", "phrase"], "left").where(f"NOT ({stretch})")
    counts = often.where("words < 4").select("lang", "phrase", "n")
    halves = (
        candidates.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
        .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
        .withColumn("right", F.expr("substr(phrase, length(left) + 2)"))
        .join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    )
    score = f"CAST(a AS decimal(20,0)) * {scale} div (CAST(l AS decimal(20,0)) + r)"
    cut = halves.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr(score).alias("score"), "k", "l", "r")).alias("cut"))
    order = F.desc("score"), F.desc("a"), "phrase"
    # the best of each of many shares of a language hold the best of all
    share = Window.partitionBy("lang", F.expr("pmod(xxhash64(phrase), 1024)")).orderBy(*order)
    best = (
        cut.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("place", F.row_number().over(share))
        .where(f"place <= {top}")
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
        .where(f"rank <= {top}")
    )
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
