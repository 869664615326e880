"""Phrase mining: equal to a plain version that counts every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from rowsmith.llm import phrases


def plain_phrases(docs, limit):
    """The definition, with every phrase of up to four words counted."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    rows = []
    for lang, f in counts.items():
        able = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        inside = {q for p, b in able.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                  if (q := p[i:i + n]) in able and 100 * b >= 80 * able[q]}
        scored = []
        for p, a in able.items():
            if p not in inside:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:limit], 1):
            rows.append((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return sorted(rows)


def found(spark, docs, limit):
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, text string, n int, phrase string")
    return sorted(tuple(r) for r in phrases.mine_phrases(frame, limit).collect())


def test_equals_the_definition(spark):
    pick = random.Random(3)
    idioms = ["New York City", "new york", "à la carte", "of the", "the end of the", "x x x x", " one two", "漢 字"]
    docs = []
    for i in range(400):
        parts = [pick.choice(idioms + ["a", "b", "the", "of", "end", "x"]) for _ in range(pick.randrange(80))]
        text = "".join(p + pick.choice([" ", " ", "  ", "\t", ", ", ".\n", "\x0b", " \x1c "]) for p in parts)
        docs.append((pick.choice(["en", "en", "de", None, "und"]), text))
    docs += [("en", None), ("en", ""), ("fr", "..."), ("fr", " "), ("en", "the end of the " * 5000)]
    for limit in (5, 1000):
        assert found(spark, docs, limit) == plain_phrases(docs, limit)


def test_chunks_end_where_pieces_end(monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK", 10)
    texts = ["one two three, four", None, "a b c d e f g h i j k. l"]
    batch = pa.RecordBatch.from_arrays([pa.array(["en", "en", "de"]), pa.array(texts)], ["lang", "text"])
    chunks = list(phrases._chunks([batch]))
    assert len(chunks) > 2
    words = {lang: b" ".join(w for of, c in chunks if of == lang for w in c if w != b"\xff") for lang in ("en", "de")}
    assert words == {"en": b"one two three four", "de": b"a b c d e f g h i j k l"}


def test_empty_table(spark):
    assert found(spark, [], 10) == []
    assert found(spark, [("en", None)], 10) == []
