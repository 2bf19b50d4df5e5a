"""Phrases that belong together, against plain counting on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tidewater.llm import collocations


def plain(rows, least, top):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[k:k + n]) for n in range(1, 6) for k in range(len(words) - n + 1))
    often = {phrase: a for phrase, a in counts.items() if a >= least and len(phrase) > 2}

    def inside(short, long):
        return any(long[k:k + len(short)] == short for k in range(len(long) - len(short) + 1))

    rows = []
    for (lang, *words), a in often.items():
        if any(other[0] == lang and len(other) - 1 > len(words) and f >= a and inside(words, list(other[1:]))
               for other, f in often.items()):
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        rows.append((lang, -score, -a, " ".join(words).encode(), l, r, totals[lang]))
    ranks, out = Counter(), []
    for lang, score, a, phrase, l, r, n in sorted(rows):
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], phrase.decode(), -a, l, r, n, -score))
    return out


@pytest.fixture(scope="module")
def rows():
    made, words = random.Random(11), ["New", "york", "city", "hall", "of", "the", "é", "漢字", "x\xa0y", "A"]
    texts = [" ".join(made.choice(words) + made.choice(["", "", "", ",", "\n", " \t"]) for _ in range(made.randrange(1, 60)))
             for _ in range(150)]
    texts += ["in the city of new york " * 30, None, "", " \t\n", "one", "...", "copy of a copy. " * 5, "copy of a copy. " * 5]
    return [(k, text, (None, "en", "fr", "en")[k % 4]) for k, text in enumerate(texts)] + [(3, texts[3], "en")]


@pytest.mark.parametrize("least, top, size", [(5, 2000, 1 << 18), (12, 7, 64)])
def test_phrases_equal_plain_counts(spark, rows, least, top, size):
    docs = spark.createDataFrame([(*row, 1, "extra") for row in rows],
                                 "doc_id long, text string, lang string, n long, phrase string").repartition(3)
    found = collocations.collocations(docs, least=least, top=top, size=size)
    assert sorted(map(tuple, found.collect())) == sorted(plain(rows, least, top))
    assert collocations.collocations(docs.where("false"), least=least).count() == 0


def test_summaries_keep_every_frequent_key():
    made = np.random.default_rng(3)
    keys = made.zipf(1.3, 40_000).clip(max=1 << 31).astype(np.uint32)
    summary = collocations.Summary(500)
    for part in np.array_split(keys, 40):
        summary.add(part, np.ones(len(part), np.int64))
    frequent = {key for key, n in Counter(keys.tolist()).items() if n > len(keys) // 500}
    assert frequent <= set(summary.frequent(len(keys) // 500 + 1).tolist())
    assert summary.lost <= len(keys) / 500 and len(summary.keys) <= 500


def test_packed_keys_come_back():
    keys, counts = np.array([5, 1 << 31, 7], np.uint32), np.array([1, 300, 70_000])
    back = collocations._unpacked(*collocations._packed(keys, counts))
    assert dict(zip(*(column.tolist() for column in back))) == {5: 1, 1 << 31: 300, 7: 70_000}
