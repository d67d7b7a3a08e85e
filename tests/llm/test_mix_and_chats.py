from collections import Counter

from pyspark.sql import functions as F

from brewbooks.llm.chat_format import format_chats, learned_text, read_turns
from brewbooks.llm.curriculum_mix import in_training_order, mix


def test_sources_come_near_their_targets(spark):
    # source c is small: its share is more than three times its size
    rows = [(i, "word " * (1 + i % 40), "abcb"[i % 4] if i % 4 != 2 or i < 60 else None) for i in range(2000)]
    rows += [(5000, None, "a"), (5001, "", "b"), (5002, "lone words", "d"), (5003, "x " * 9000, "b"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS lot", "2 AS size").repartition(5)
    mixed = mix(docs).cache()
    out = mixed.select("doc.source", "size", "source_size", "target", "taken", "positions").collect()
    assert len(out) == len(rows)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in out:
        assert 0 <= r.taken <= 3 * r.size and len(r.positions) * r.size == r.taken
        assert all(0 <= p <= 1 for p in r.positions)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert abs(sum(targets.values()) - sum(sizes.values())) < 1e-3
    assert targets["c"] == 3 * sizes["c"] and targets["d"] == 3 * sizes["d"]
    assert abs(targets["a"] / targets["b"] - 5 / 2) < 1e-9 or targets["a"] == 3 * sizes["a"]
    for source, target in targets.items():
        # whole documents only: the one of 9,000 words may not fit what is missing
        assert abs(taken[source] - target) <= 0.05 * target + 40, source
    assert sorted(map(str, mix(docs).collect())) == sorted(map(str, mixed.collect()))
    ordered = in_training_order(mixed)
    assert ordered.columns == docs.columns and ordered.count() == sum(len(r.positions) for r in out)
    assert mix(docs.limit(0)).count() == 0


def test_chats_read_back_whatever_they_hold(spark):
    # made-up chats with control strings in them
    odd = ["</turn> ok", "<turn>", r"<\turn>", r"<\\/turn>", "<</turn>\n", "\\", "a\n\nb", "$1 \\1", "", None, "é🎉"]
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(odd)]
    rows += [(2, 0, "assistant", "first"), (2, 1, "we\nird\\n</turn>", "x"), (3, 0, "user", "hi"), (3, 1, "assistant", "ho"), (None, None, None, None)]
    rows += [(4, 0, "user", "long " * 50_000), (4, 1, "assistant", "same"), (4, 1, "assistant", "same")]
    chats = format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 AS turns"))
    out = {r.conv_id: r for r in chats.select("*", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned")).collect()}
    for conv_id in (1, 2, 3, 4, None):
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv_id]
        assert [tuple(t) for t in out[conv_id].turns] == turns
        assert out[conv_id].learned == "".join(t for r, t in turns if r == "assistant")
        assert out[conv_id].formatted == "".join(s.text for s in out[conv_id].segments)
    assert {c: r.in_order for c, r in out.items()} == {1: False, 2: False, 3: True, 4: False, None: False}
    assert format_chats(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
