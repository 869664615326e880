"""Licence notices against Dice coefficients worked out in plain Python."""

from __future__ import annotations

import random
import re

from rowsmith.llm import license_scan


def pairs(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def test_matches_equal_plain_comparison(documents):
    chosen, rows = random.Random(3), []
    for i in range(300):
        words = chosen.choice(license_scan.NOTICES)[1].split()
        for _ in range(chosen.randint(0, 3)):
            words[chosen.randrange(len(words))] = chosen.choice(["the", "work", "License", "x"])
        rows.append((i, "Some text.\n" + " ".join(words) + "\n\n" + "other words " * 50))
    rows += [(900, None), (901, ""), (902, "license"), (903, rows[0][1]), (904, "w " * 100_000)]
    expected = {}
    for doc_id, text in rows:
        for line, words in enumerate((text or "").split("\n")):
            own = pairs(words)
            scores = [(-2 * len(own & pairs(t)) / (len(own) + len(pairs(t))), name) for name, t in license_scan.NOTICES]
            if own and -min(scores)[0] >= 0.8:
                expected[doc_id, line] = (min(scores)[1], round(-min(scores)[0], 9))
    found = license_scan.scan_licenses(documents(rows)).collect()
    assert {(r.doc_id, r.line): (r.license, round(r.dice, 9)) for r in found} == expected
    assert len(found) == len(expected) > 100
