import random
from collections import Counter, defaultdict

from brewbooks.llm.collocations import collocations


def _expected(rows, least, top):
    """The same by plain counting of every phrase."""
    table = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", "abcdefghijklmnopqrstuvwxyz " + "." * 10)
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in (text or "").translate(table).split("."):
            words = [w for w in piece.split(" ") if w]
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        found = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_phrases_equal_plain_counts(spark):
    rng = random.Random(3)
    words = ["the", "of", "Ein", "été", "naïve", "x\x1fy", " ", "rock", "and", "roll", "\U0001f600"]
    rows = []
    for i in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(rng.randint(0, 60)))
        rows.append((rng.choice(["en", "de", None]), text + " rock and roll forever now" * (i % 3)))
    rows += [("en", None), ("en", ""), ("fr", "one"), ("und", "the of the of"), ("en", "a " * 5000), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS phrase", "2 AS n").repartition(3)
    for least, top in ((5, 2000), (3, 7)):
        assert sorted(map(tuple, collocations(docs, least=least, top=top).collect())) == _expected(rows, least, top)
    assert collocations(docs.limit(0)).count() == 0
