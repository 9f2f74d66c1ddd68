"""Each operator on small rows made up for the test, with odd ones among them,
against a plain computation of the same result."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from ledgerline.llm import (byte_bpe, chat, fingerprints, html_text, near_duplicates, packing, quality_classifier,
                            quality_rules, url_filter, warc)

WORDS = "ash bay cod dew elm fig gum hay ivy jam kit log mud nut oak pea".split()


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Good and bad texts, null, empty, white space only, repeated rows and null
    ids, with columns whose names the operators use themselves."""
    texts = [prose(i) for i in range(40)] + ["### $$$ | %% " * 30 + str(i) for i in range(20)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    rows += [(100, None, "x", 1), (101, "", "x", 1), (102, " \n\t ", "x", 1), (0, texts[0], "x", 1), (None, texts[1], "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, rules string, quality_score int").repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([*((i, int(i < 40)) for i in range(60)), (None, 1), (3, None)],
                                 "doc_id long, quality int")


def test_chat_round_trip(spark):
    forged = r"<|text|> <\|end|> \\<|role|>"  # Made up to look like the template's own markers.
    rows = [(1, 0, "user", forged), (1, 1, "assistant", "a<"), (1, 2, "assistant", r"\|b"), (1, 3, None, None),
            (2, None, "assistant", ""), (None, 0, "user", "x"), (2, None, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns)
    got = {r.conv_id: r for r in formatted.select(
        "conv_id", chat.parse_formatted(formatted.formatted).alias("turns"),
        chat.loss_text(formatted.segments).alias("loss")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", forged), ("assistant", "a<"), ("assistant", r"\|b"), ("", "")]
    assert got[1].loss == r"a<\|b"
    assert (len(got[2].turns), got[2].loss, len(got[None].turns)) == (2, "", 1)
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/", "same"), (2, "http://b/\r\nX: y", "same"), (3, None, None), (4, "u", ""), (None, "v", "é" * 3000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, str(tmp_path / "warc"), archive_bytes=500)
    got = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in got.items()} == {
        1: ("revisit", 2, 4), 2: ("response", None, 4), 3: ("revisit", 4, 0), 4: ("response", None, 0),
        None: ("response", None, 6000)}
    assert got[None].payload.decode() == "é" * 3000
    assert got[1].payload_digest == base64.b32encode(hashlib.sha1(b"same").digest()).decode()


@pytest.mark.parametrize("received", [1, 5, 40, 64, 200])
def test_archives_cut_anywhere_are_found(received):
    record = warc.make_record(1, "u", b"payload" * 9, None, False)
    with pytest.raises(warc.ArchiveError):
        list(warc.read_records(iter([record + record[:received]])))


def test_archive_damage_is_found():
    record = warc.make_record(1, "u", b"payload", None, False)
    assert [r.http()[1] for r in warc.read_records(iter([record[:9], record[9:] + record]))] == [b"payload"] * 2
    with pytest.raises(warc.ArchiveError):
        list(warc.read_records(iter([record[:-9]])))
    with pytest.raises(warc.ArchiveError):
        warc.parse_record(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n")


def test_classifier_on_held_out_texts(spark, docs, labels):
    model = quality_classifier.fit_classifier(docs, labels.where("doc_id % 4 != 0"))
    scored = quality_classifier.score_documents(docs, model).where("doc_id % 4 = 0 and doc_id < 60").collect()
    assert all((r.quality_score >= 0.3) == (r.doc_id < 40) for r in scored) and len(scored) == 16
    assert quality_classifier.score_documents(docs, model).where("quality_score between 0 and 1").count() == docs.count()
    nothing = quality_classifier.fit_classifier(docs, labels.limit(0))
    assert 0 <= nothing.score([""])[0] <= 1


def test_rules(spark, docs, labels):
    field = quality_rules.train_field(docs, labels)
    got = {r.doc_id: r.rules for r in quality_rules.judge_documents(docs, field).collect()}
    assert all(got[i].kept for i in range(40)) and not any(got[i].kept for i in range(40, 60))
    assert got[100].n_words == got[102].n_words == 0 and got[100].base_failed
    counts, *_ = quality_rules.base_counts("a b c\na b c\n\n é|# x")
    assert counts == (8, 10, 2, 1, 6)
    assert quality_rules.judge_documents(docs.limit(0), field).count() == 0


def test_rules_learn_from_long_texts(spark):
    texts = ["\n".join(prose(100 * i + k, 8) if i < 10 else f"### ${i} | %{k} &&" for k in range(90)) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    field = quality_rules.train_field(docs, docs.selectExpr("doc_id", "int(doc_id < 10) as quality"))
    shares = [field.content_share(*quality_rules.base_counts(text)[1:]) for text in texts]
    assert min(shares[:10]) > 0.5 > max(shares[10:])


def test_stages_keep_all_columns(spark, docs, labels, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for stage in (quality_classifier.keep_good_documents, quality_rules.keep_by_rules, near_duplicates.keep_one_of_each):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.schema == docs.schema
        assert {r.doc_id for r in kept.where("rules = 'x' and quality_score = 1").collect()} >= set(range(40))


def test_viterbi_equals_all_paths():
    rng = np.random.default_rng(0)
    field = quality_rules.LineField(rng.normal(size=(2, 8)), rng.normal(size=(2, 2)))
    for n in range(1, 8):
        x = rng.normal(size=(n, 8))
        emit = x @ field.weights.T
        paths = [[k >> i & 1 for i in range(n)] for k in range(2 ** n)]
        best = max(paths, key=lambda p: sum(emit[range(n), p]) + sum(field.moves[a, b] for a, b in zip(p, p[1:])))
        assert field.decode(x).tolist() == best


def test_encoding_equals_the_vocabularys_own():
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY)
    tokens = byte_bpe.read_ranks(path)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    theirs = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(tokens)},
                               special_tokens={})
    rng = random.Random(1)
    texts = ["", " ", "  a", "a  ", "it's 12\n\n x　\x1cy"] + ["".join(
        rng.choice(" \n\t'stéß漢1.,-\x1f\xa0 😀́ab") for _ in range(rng.randrange(30))) for _ in range(3000)]
    ours = byte_bpe.Encoder(tokens)
    for text, ids in zip(texts, ours.encode(texts)):
        assert ids.tolist() == theirs.encode_ordinary(text)
        assert ours.decode(ids) == text.encode()


def test_fingerprints(spark, docs):
    got = fingerprints.add_sketch(docs, "text", "s").collect()
    assert all((len(r.s) == 0) == (not (r.text or "").split()) for r in got)
    long, part = prose(1, 4000), " ".join(prose(1, 4000).split()[:1000])
    pair = fingerprints.add_sketch(fingerprints.add_sketch(
        spark.createDataFrame([(long, part)], "a string, b string"), "a", "x"), "b", "y")
    inside, alike = pair.select(fingerprints.containment(pair.y, pair.x), fingerprints.likeness(pair.x, pair.y)).head()
    assert inside == 1.0 and abs(alike - 0.25) < 0.03


def test_containment_of_short_passages(spark):
    """Passages of nine words in a long text are never reported as missing from it."""
    words = prose(5, 2000).split()
    rows = [(" ".join(words), " ".join(words[i:i + 9])) for i in range(0, 1900, 19)] + [("a b", "")]
    pairs = fingerprints.add_sketch(fingerprints.add_sketch(
        spark.createDataFrame(rows, "long string, part string"), "long", "x"), "part", "y")
    got = [r[0] for r in pairs.select(fingerprints.containment(pairs.y, pairs.x)).collect()]
    assert set(got) == {1.0, None} and got.count(1.0) > 60


def test_extraction(spark):
    side = "<nav>menu</nav><div class='cookie-notice'>We use <p>cookies</div>"
    menu = "home news sport weather travel money food games about contact"
    rows = [(1, "http://h/1", f"{side}<article><h1>T &amp; U</h1><p>a <b>b</b>\n c<p>d<section class=comments>no</section></article>x"),
            (2, "http://h/2", f"<div>{menu}</div><div>first story</div>"), (3, "http://h/3", f"<div>{menu}</div><p>second"),
            (4, None, None), (5, "http://g/", f"<p>{menu}</p><script>if (a<b) '</p>'</script>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert got == {1: "T & U\na b c\nd\nx", 2: "first story", 3: "second", 4: "", 5: menu}


def test_rare_tokens_have_vectors_of_their_own():
    tokens = [f"rare{i}" for i in range(3000)]
    assert len(np.unique(quality_classifier.own_vectors(tokens), axis=0)) > 2990


@pytest.mark.parametrize("html, text", [
    ("<body class='single has-sidebar'><article>a<p>b</article><div class=sidebar>no</div></body>", "a\nb"),
    ("<body class='has-sidebar'><div>a</div><div id=sidebar>no</div>", "a"),
    ("<main class='with-sidebar'>a</main>", "a"),
    ("<article class='post comments-open'>a<div class=comments><article class=comment>no</article></div></article>", "a"),
    ("<form id=page><nav>no</nav><div><h1>a</h1><p>b</div></form><form><p>no</form>", "a\nb"),
    ("<div class='content sidebar-right'><article>a long one</article></div><div class=related><article>no</article></div>", "a long one"),
    ("<article>a<p class=ad>no<p>b<ul><li class=share>no<li>c</ul>d</article>", "a\nb\nc\nd"),
    ("<table><tr><td class=menu>no<td>a<tr><td>b</table>c", "a\nb\nc"),
    ("<h1>Short headline</h1><article>a</article>", "Short headline\na"),
    ("<header>no</header><article><header>a</header>b</article><article class=comment>no", "a\nb"),
    ("<div class=wrap-no-sidebar>a</b></i></div></div></div>b<", "a\nb<"),
])
def test_extraction_of_common_layouts(html, text):
    assert "\n".join(block for kind, block in html_text.page_blocks(html) if kind != "aside") == text


def test_repeated_runs_equal_a_plain_search(spark):
    """Pages of one host without articles: tokens in runs of 8 that another page has go."""
    rng = random.Random(8)
    shared = [" ".join(rng.choices(WORDS, k=12)) for _ in range(4)]
    pages = [[prose(100 + i, 40), *rng.sample(shared, 2), f"only {i}"] for i in range(12)]
    tokens = [" ".join(blocks).split() for blocks in pages]
    runs = [{tuple(t[i:i + 8]) for i in range(len(t) - 7)} for t in tokens]
    expected = {}
    for n, t in enumerate(tokens):
        gone = {i + k for i in range(len(t) - 7) for k in range(8)
                if any(tuple(t[i:i + 8]) in other for m, other in enumerate(runs) if m != n)}
        expected[n] = [x for i, x in enumerate(t) if i not in gone]
    rows = [(n, "http://h/", "".join(f"<div>{b}</div>" for b in blocks)) for n, blocks in enumerate(pages)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text.split() for r in got} == expected


def test_extraction_of_copies(spark):
    menu = "home news sport weather travel money food games about contact"
    story, other, third = prose(1), prose(2), prose(3)
    edited = story.replace(story.split()[30], "edited")
    texts = [story, story, edited, other, third, ""]
    rows = [(i, f"http://h/{i}", f"<div>{menu}</div><div>{text}</div>") for i, text in enumerate(texts)]
    rows += [(6, "http://h/6", f"<div>{menu}</div><article>teaser</article><div>{prose(4)}</div><div>1 May</div>")]
    rows += [(i, "http://mirror/", f"<div>{story}</div>") for i in (7, 8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert got == {**dict(enumerate(texts)), 6: f"teaser\n{prose(4)}\n1 May", 7: story, 8: story}


def test_packing(spark):
    sizes = [(i, n) for i, n in enumerate([0, 1, 100, 8192, 20_000, 3000, 1024, None])]
    rows = packing.pack_documents(spark.createDataFrame(sizes, "doc_id long, n_words long"), block=4).collect()
    placed = sorted((d, s, n) for r in rows for d, s, n in zip(r.doc_ids, r.starts, r.sizes))
    assert {d: sum(n for e, _, n in placed if e == d) for d, _ in sizes} == {d: n or 0 for d, n in sizes}
    assert [p for p in placed if p[0] == 4] == [(4, 0, 8192), (4, 8192, 8192), (4, 16384, 3616)]
    assert all(r.used == sum(r.sizes) <= r.length and r.length in packing.LENGTHS for r in rows)


@pytest.mark.parametrize("size, fill", [(600, 0.87), (1100, 0.8)])
def test_packing_fills_sequences_with_texts_of_one_length(size, fill):
    packed = packing.pack([(size, i, 0) for i in range(3000)])
    assert sum(len(held) for _, _, held in packed) == 3000
    assert sum(used for _, used, _ in packed) >= fill * sum(length for length, _, _ in packed)


@pytest.mark.parametrize("block", [1000, 7])
def test_near_duplicates_equal_all_pairs(spark, block):
    rng, texts = random.Random(3), []
    for family in range(6):
        base = prose(family, 80).split()
        for _ in range(25):
            words = list(base)
            for _ in range(rng.randrange(9)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append(" ".join(words))
    texts += [texts[5].upper(), "", None, "one", "ONE", "one two"]
    sets = [{tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if (w := (t or "").lower().split()) else set() for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for k, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[k]:
                low, high = sorted((group[i], group[k]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([*enumerate(texts), (None, "one")], "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, 3, 85, block).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert got[None].kept and got[None].component_id is None


def test_urls(spark):
    rows = [(1, "https://A.Example.net/en/5?x"), (2, "http://b.net/x"), (3, "http://example.com/de/1"),
            (4, "ftp://shop.org/fr/"), (5, None), (6, "no scheme/x"), (7, "http://bad.com/spam/9"), (8, "http://bad.com/news/9")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    seen = spark.createDataFrame([(f"http://bad.com/{part}/{i}", int(part == "news")) for i in range(60)
                                  for part in ("spam", "news")], "url string, good int")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, seen).collect()}
    assert [(got[i].rule, got[i].verdict) for i in range(1, 9)] == [
        ("example.net/en/", "allow"), ("net/", "block"), ("example.com/de/", "block"), ("org/fr/", "allow"),
        (None, "allow"), (None, "allow"), (None, "block"), (None, "allow")]
    assert (got[1].host, got[1].path, got[6].host, got[6].path) == ("a.example.net", "/en/5", "", "")
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_bad_sections_are_found_anywhere(spark):
    sections = [a + b for a in WORDS[:8] for b in WORDS[:5]]
    seen = [(f"http://wide.com/{s}/{i}", int(s != sections[7])) for s in sections for i in range(100)]
    seen += [(f"http://deep.com/a/b/{i % 7}/c/{s}/{i}", int(s == "news")) for s in ("spam", "news") for i in range(60)]
    seen += [(f"http://digits.com/{s}/{i}", int(s == "mp3")) for s in ("casino777", "mp3") for i in range(60)]
    urls = {f"http://wide.com/{sections[7]}/x": "block", f"http://wide.com/{sections[8]}/x": "allow",
            "http://wide.com/new/x": "allow", "http://deep.com/a/b/9/c/news/x": "allow",
            "http://digits.com/casino777/x": "block", "http://digits.com/mp3/x": "allow",
            "http://deep.com/a/b/5/c/spam/x": "block"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.judge_urls(pages, spark.createDataFrame(seen, "url string, good int")).orderBy("page_id").collect()
    assert [r.verdict for r in got] == list(urls.values())
