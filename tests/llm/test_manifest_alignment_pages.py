"""Merkle manifest, tokenizer alignment and HTML extraction on small rows, against plain recounts.

All texts and pages here are made up for the tests.
"""

import hashlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sessionlens.llm import alignment, html_text, merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """Root of a list of digests, and the siblings before and after every leaf's ancestors."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    paths[leaf].append(("".join(nodes[x] for x in run if x < k), "".join(nodes[x] for x in run if x > k)))
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        nodes = [sha("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


def test_manifest_matches_a_plain_tree(spark):
    # Owners of many sizes, among them single rows, NULL and repeated rows; a column named like an inner one.
    sizes = {None: 5, "": 1, "a": 760, "b": 27, "c": 28, "é": 3, "z": 10}
    rows = [(i % 700 if i % 50 else None, owner, f"text {i % 700}", i) for owner, n in sizes.items() for i in range(n)]
    rows += rows[:3]
    table = spark.createDataFrame(rows, "id long, owner string, text string, lo long")
    leaf = merkle.digest([F.col("id"), F.col("text")])
    got = merkle.manifest(table, leaf, F.col("owner"), F.col("id"), {"id": F.col("id")}).withColumn("folded", merkle.fold(F.col("leaf"), F.col("path"))).collect()

    by_owner = defaultdict(list)
    for i, owner, text, _ in rows:
        written = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text))
        by_owner[owner].append((i is not None, i or 0, sha(written)))
    owners = sorted(by_owner, key=lambda o: (o is not None, (o or "").encode()))
    trees = {o: tree([x[2] for x in sorted(by_owner[o])]) for o in owners}
    root, upper = tree([trees[o][0] for o in owners])
    expected = Counter()
    for o, above in zip(owners, upper, strict=True):
        for (_, _, digest), path in zip(sorted(by_owner[o]), trees[o][1], strict=True):
            expected[digest, trees[o][0], root, tuple(path + above)] += 1
    assert Counter((r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["path"]))) for r in got) == expected
    assert all(r["folded"] == r["root"] for r in got)
    assert merkle.manifest(table.limit(0), leaf, F.col("owner"), F.col("id")).count() == 0


def test_a_changed_leaf_leads_to_another_root(spark):
    table = spark.range(40).withColumn("owner", F.lit("one"))
    found = merkle.manifest(table, merkle.digest([F.col("id")]), F.col("owner"), F.col("id"), {"id": F.col("id")})
    changed = merkle.fold(F.when(F.col("id") == 7, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf")), F.col("path"))
    assert [r["id"] for r in found.where(changed != F.col("root")).collect()] == [7]


TEXTS = [
    "The cat sat on the mat.", "the  cat\t sat \n\n on the mat ", None, "", " ", " lead and trail ", "don't 'll 12 345  6,7", "<s> plain </s> <|endoftext|>",
    "a mark ▁ of spaces", "é \U0001f389 漢字かな漢字", "x" * 3000, "word " * 2000, "The cat sat on the mat.",
]


@pytest.mark.parametrize("known", [1 << 20, 5])
def test_alignment_matches_whole_texts(spark, monkeypatch, known):
    monkeypatch.setattr(alignment, "KNOWN_LINKS", known)  # with few known links, the others come from the join
    a_path, b_path = alignment.default_models()
    a_model, b_model = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    a_model.encode_special_tokens = True
    pair = alignment.TokenizerPair(a_path, b_path)
    expected, linked = [], []
    for text in TEXTS:
        whole = b" " + (text or "").encode()
        a, b = a_model.encode(whole.decode(), add_special_tokens=False).ids, b_model.encode(text or "")
        spans = []
        for ids, table in ((a, pair.a_bytes), (b, pair.b_bytes)):
            ends, at = [], 0
            for i in ids:
                ends.append((at, at + len(table[i])))
                at += len(table[i])
            spans.append((ends, b"".join(table[i] for i in ids)))
        (a_spans, a_text), (b_spans, b_text) = spans
        if not text or a_text != whole or b_text != whole:
            expected.append((0, 0, 0, ""))
            linked.append([])
            continue
        cuts = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        groups = []
        for low, high in zip([0, *cuts[:-1]], cuts, strict=True):
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, sp, strict=True) if low <= s and e <= high) for ids, sp in ((a, a_spans), (b, b_spans))))
        expected.append((len(a), len(b), len(groups), sha(";".join(groups))))
        linked.append([(i, j) for i, (s, e) in zip(a, a_spans, strict=True) for j, (u, v) in zip(b, b_spans, strict=True) if max(s, u) < min(e, v)] if len(a) < 2000 else [])
        if len(a) >= 2000:  # one word again and again
            (first,) = set(zip(a[:-1], b[:-1], strict=True))
            linked[-1] = [first] * (len(a) - 1) + [(a[-1], b[-1])]
    counts = Counter(x for links in linked for x in set(links))
    most = {}
    for (i, _), n in counts.items():
        most[i] = max(most.get(i, 0), n)
    rows = [(k // 2, t, "x") for k, t in enumerate(TEXTS)]  # ids repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string")
    got = alignment.score_links(alignment.align_documents(docs, a_path, b_path), len(pair.b_bytes))
    names = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum"]
    want = [(k // 2, *e, len(x), sum(counts[p] == most[p[0]] for p in x), sum(counts[p] for p in x)) for k, (e, x) in enumerate(zip(expected, linked, strict=True))]
    assert sorted(tuple(r) for r in got.select(names).collect()) == sorted(want)
    assert alignment.score_links(alignment.align_documents(docs.limit(0), a_path, b_path), len(pair.b_bytes)).count() == 0


def test_new_words_are_encoded_together(monkeypatch):
    pair = alignment.TokenizerPair(*alignment.default_models())
    library, asked = pair.b, []

    class Recorder:
        def encode(self, texts, **options):
            asked.extend(texts)
            return library.encode(texts, **options)

    pair.b = Recorder()
    words = [f"w{i}" for i in range(1000)]
    texts = [" ".join(words), " ".join(reversed(words))]
    first = list(map(list, pair.align(texts)))
    assert len(asked) <= 20 and sorted(" ".join(asked).split()) == sorted(words)
    monkeypatch.setattr(alignment, "KEPT_WORDS", 10)  # all words are forgotten and learned again
    assert list(map(list, pair.align(texts))) == first and len(asked) <= 40
    assert not any(map(any, pair.align(["", ""])))


LONG = "The river was high in the spring and it had taken the old bridge, so that all who lived on the other side came by boat."
MARKED = f"""<html><head><title>Not here</title><style>p {{}}</style></head><body class="has-sidebar"><header><p>Site name</p></header>
<nav><a href="/">Home</a></nav><div class="cookie-notice">{LONG}</div>
<article><header><h1>A &amp; B</h1></header><p>One<b>two</b>  three<br>four &lt;five&gt;</p><script>var x = "</p>";</script><p>{LONG}
<p>Short<div class="ad">{LONG}</div><form><p>Your mail</p></form><ul><li><a href="x">Read more</a></li><li>First</li></ul>
<table><tr><td>a</td><td>b</td></tr></table></article><section id="comments"><article><p>{LONG}</p></article></section>
<p>{LONG}</p><footer>&copy; us</footer>"""
PLAIN = f"<div><a href=x>Home</a> <a href=y>News</a></div><div>Menu</div><h2>Title</h2><p>{LONG}</p><p>Yes.</p><p>{LONG}</p><div>Between both</div><div><a href=z>Imprint</a></div>"


def test_main_text_of_pages(spark):
    rows = [(0, MARKED, "u", "x"), (1, PLAIN, "u", "x"), (2, None, None, "x"), (3, "", "u", "x"), (4, "<p>Cut of", "u", "x"), (5, "<a " * 50_000, "u", "x"), (6, "<!--" * 50_000 + f"<p>{LONG}", "u", "x")]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, html string, url string, text string")
    got = html_text.extract_text(pages)
    assert got.columns == ["page_id", "url", "text"] and got.count() == 8
    texts = {r["page_id"]: r["text"] for r in got.collect()}
    assert texts[0].split("\n") == ["A & B", "Onetwo three four <five>", LONG, "Short", "First", "a b"]
    assert texts[1].split("\n") == ["Title", LONG, "Yes.", LONG, "Between both"]
    assert [texts[k] for k in range(2, 7)] == ["", "", "", "", LONG]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_open_blocks_follow_the_nearest_decided_one():
    link = "<p><a href=x>Somewhere else</a></p>"
    page = f"{link}<p>Near links</p><p>Still open</p><p>Near text</p><p>{LONG}</p>"
    assert html_text.main_text(page).split("\n") == ["Still open", "Near text", LONG]
