"""Token alignment against a plain version on small made-up texts."""

import hashlib
from collections import Counter, defaultdict

import pytest

from tidewater.llm import alignment

TEXTS = ["The quick brown fox.", "the quick brown fox", "", None, " ", "two\n\nlines\t and  more   ", "漢字 😀 é é ½",
         "a▁b keeps no bytes", "<|endoftext|> <s> </s> <0x41>", "x=-" * 700, "the " * 50, "\x00\r\n\x1c", "ab" * 3000]


@pytest.fixture(scope="module")
def expected():
    import sentencepiece
    from tokenizers import Tokenizer

    files = alignment.tokenizer_files()
    one = Tokenizer.from_str(files[0])
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    letters = alignment._byte_letters()
    rows, links_of = [], []
    for text in [*TEXTS, TEXTS[0]]:
        a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        parts = [bytes(letters[c] for c in one.id_to_token(i)) for i in a]
        pieces = [bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i)
                  else two.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(parts) != b"".join(pieces) or b"".join(pieces) != (" " + text).encode():
            a, b, parts, pieces = [], [], [], []
        ends = [[len(b"".join(side[:k + 1])) for k in range(len(side))] for side in (parts, pieces)]
        groups = defaultdict(lambda: ([], []))
        shared = sorted(set(ends[0]) & set(ends[1]))
        for side, ids in enumerate((a, b)):
            for token, end in zip(ids, ends[side]):
                groups[next(s for s in shared if s >= end)][side].append(token)
        links = Counter((i, j) for x, y in groups.values() for i in x for j in y)
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for _, (x, y) in sorted(groups.items()))
        rows.append([len(a), len(b), len(groups), sum(links.values()),
                     hashlib.sha256(written.encode()).hexdigest() if a else ""])
        links_of.append(links)
    count = Counter(link for links in links_of for link in links)
    most = defaultdict(int)
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    for row, links in zip(rows, links_of):
        row += [sum(n for link, n in links.items() if count[link] == most[link[0]]),
                sum(n * count[link] for link, n in links.items())]
    return [tuple(row) for row in rows]


@pytest.mark.parametrize("share", [1, 12, alignment.FREQUENT_SHARE])
def test_links_equal_a_plain_alignment(spark, expected, share):
    rows = [(k % len(TEXTS) if k != 4 else None, text, "extra", 1) for k, text in enumerate([*TEXTS, TEXTS[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string, n_best int").repartition(3)
    found = alignment.score_links(docs, alignment.tokenizer_files(), share=share)
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert sorted((str(r.doc_id), *(r[c] for c in columns)) for r in found.collect()) == sorted(
        (str(row[0]), *values) for row, values in zip(rows, expected))
    assert alignment.score_links(docs.where("false"), alignment.tokenizer_files()).count() == 0
