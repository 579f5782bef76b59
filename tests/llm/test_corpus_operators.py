"""Corpus operators on small hand-built rows, against brute force and exact round trips."""

from __future__ import annotations

import os
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barsmith.llm import exact_duplicates, fingerprints, jobs, language_id, main_text, near_duplicates, packing, quality, secrets, sentence_pieces
from barsmith.llm.components import components
from barsmith.session import work_dir

SCHEMA = "doc_id long, text string, lang string, count string, bucket string, node string"


def _words(rng, n):
    return [f"w{i}" for i in rng.integers(0, 5000, n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Invented words: originals, edited and exact copies, and odd rows."""
    rng = np.random.default_rng(5)
    rows: list[tuple[int | None, str | None]] = []
    for i in range(12):
        words = _words(rng, 120)
        rows.append((10 * i, " ".join(words)))
        for k in range(1, 4):
            edited = list(words)
            for at in rng.integers(0, 120, k):
                edited[at] = f"edit{i}x{k}"
            rows.append((10 * i + k, " ".join(edited)))
    rows += [(900, rows[0][1]), (901, rows[0][1].upper()), (902, None), (903, ""), (904, " \n\t"), (905, "one two"), (906, "ONE  two"), (907, "é" * 30_000)]
    return rows + [(907, "é" * 30_000), (908, "ein 漢字 \U0001f600 text")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "a", "b", "c") for i, t in texts], SCHEMA).repartition(4).cache()


def _shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _groups(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_match_brute_force(docs, texts):
    sets = {i: _shingles(t) for i, t in texts}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root = _groups(sets, links)
    rows = near_duplicates.near_duplicates(docs).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_near_copies_at_a_lower_similarity(spark):
    """Invented words: copies with a similarity of 0.82 are linked at 80 percent and not at 85."""
    rng = np.random.default_rng(8)
    rows = []
    for i in range(40):
        words = _words(rng, 104)
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join([*words[:30], "new", *words[31:70], "new", *words[71:]]))]
    similar = [len(_shingles(a[1]) & _shingles(b[1])) / len(_shingles(a[1]) | _shingles(b[1])) for a, b in zip(rows[::2], rows[1::2])]
    assert all(0.80 <= s < 0.85 for s in similar)
    copies = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_duplicates.drop_near_duplicates(copies).count() == 80
    assert {r.doc_id for r in corpus_pipeline.distinct_contents(spark, copies, "").collect()} == set(range(0, 80, 2))


def test_exact_duplicates(docs, texts):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    rows = exact_duplicates.exact_duplicates(docs).collect()
    for r in rows:
        same = [i for i, t in texts if lower(t) == lower(dict(texts)[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
    kept = exact_duplicates.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(lower(r.text) for r in kept.collect()) == sorted({lower(t) for _, t in texts})


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def test_secrets_positions_ledger_and_mask(spark):
    # Invented credentials.
    rows = [(1, "\U0001f600 token = abcdef1 end"), (2, "\U0001f600 token = abcdef1 end"), (3, "api_key: x1"), (4, "AKIA" + "Z" * 16 + " and " + "0a" * 12), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("findings", F.lit(1))
    ledger = work_dir(spark, "ledger")
    spans = lambda: {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings] for r in secrets.find_secrets(docs, ledger).collect()}
    expected = {1: [("assign", 2, 17)], 2: [("assign", 2, 17)], 3: [], 4: [("access", 0, 20), ("hex", 25, 49)], 5: []}
    assert spans() == expected
    first = spark.read.parquet(ledger).count()
    assert first == 4 and spans() == expected and spark.read.parquet(ledger).count() == first
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs, ledger).collect()}
    assert masked == {1: "\U0001f600 [secret] end", 2: "\U0001f600 [secret] end", 3: "api_key: x1", 4: "[secret] and [secret]", 5: None}


def test_no_text_of_a_private_key_is_left(spark):
    # Invented keys: random letters that open nothing.
    rng = np.random.default_rng(2)
    body = ["".join(rng.choice(list("ABCDEFGHabcdefgh0123+/"), 64)) for _ in range(400)] + ["Qx7=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    lines = "\n".join(body)
    texts = [
        (f"a\n{begin}\n{lines}\n{end}\nsome text", "a\n[secret]\nsome text"),
        (f"a\n{begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n{lines}\n{end} b", "a\n[secret] b"),
        (f"a\r\n{begin}\r\n" + "\r\n".join(body) + "\r\nsome text", "a\r\n[secret]\r\nsome text"),
        (f"{begin}\n{lines}", "[secret]"),
        ('{"k": "' + begin + "\\n" + "\\n".join(body) + '\\n"}', '{"k": "[secret]\\n"}'),
        (f"{begin}\n{lines}\nsome text\n{begin}\n{lines}\n{end}", "[secret]\nsome text\n[secret]"),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs, work_dir(spark, "ledger")).collect()}
    assert masked == {i: m for i, (_, m) in enumerate(texts)}


def test_rest_of_a_stream_is_cut_at_powers_of_two():
    assert packing.powers_of_two(10, 10, 256) == []
    assert packing.powers_of_two(0, 256, 256) == [256] and packing.powers_of_two(5, 105, 100) == [105]
    assert packing.powers_of_two(100, 111, 256) == [108, 110, 111]


def test_texts_are_encoded_in_runs_of_bounded_size():
    """However many rows a batch has, few bytes of text are split into words at once."""
    assert list(packing.text_runs([4, 6, 1, 30, 2, 0, 8], 10)) == [(0, 2), (2, 1), (3, 1), (4, 3)]
    assert list(packing.text_runs([], 10)) == []
    assert list(packing.text_runs([0, 0], 10)) == [(0, 2)]


def test_packing_keeps_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(docs, jobs.tokenizer_file("byte_bpe_50k.tiktoken"), window=256).toPandas()
    for doc_id, text in texts:
        own = pieces[pieces.doc_id == doc_id].sort_values("start", kind="stable")
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        copies = sum(i == doc_id for i, _ in texts)
        assert own.length.sum() == copies * len(ids) and (own.doc_tokens == len(ids)).all()
        if copies == 1:
            assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 256


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(3)
    for _ in range(30):
        cuts = np.cumsum(rng.integers(1, 9, 9)).tolist()
        penalties = rng.integers(0, 5, 9).astype(float).tolist()
        cost = lambda ends: sum(12 - (b - a) + penalties[cuts.index(b)] for a, b in zip([0, *ends], ends))
        fits = lambda ends: all(b - a <= 12 for a, b in zip([0, *ends], ends))
        every = [[*c, cuts[-1]] for n in range(9) for c in combinations(cuts[:-1], n)]
        assert cost(packing.plan_cuts(cuts, penalties, 12)) == min(cost(e) for e in every if fits(e))


def test_sentence_pieces_match_the_library():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as proto

    with open(jobs.tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = proto.ModelProto.FromString(f.read())
    vocabulary = sentence_pieces.load(jobs.tokenizer_file("piece_bpe_32k.model"))
    # The same pieces with log scores make a unigram model for the library.
    model.trainer_spec.model_type = 1
    for piece, score in zip(model.pieces, vocabulary.scores):
        piece.score = score
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    segmenter = sentence_pieces.Segmenter(vocabulary)
    score = lambda ids: sum(vocabulary.scores[i] for i in ids)
    for text in ("The quick brown fox", " two  spaces ", "naïve 漢字", "a\nb\tc", "x" * 300):
        ours, theirs = segmenter.ids([text])[0].tolist(), library.encode(text)
        assert score(ours) == pytest.approx(score(theirs), rel=1e-5)
        assert b"".join(vocabulary.bytes_of[i] for i in ours)[1:].decode() == text


def test_sentence_pieces_round_trip(docs, texts):
    vocabulary = sentence_pieces.load(jobs.tokenizer_file("piece_bpe_32k.model"))
    decoded = sentence_pieces.decode(sentence_pieces.encode(docs, vocabulary), vocabulary)
    assert sorted(r.text for r in decoded.collect()) == sorted(t or "" for _, t in texts)


def test_fingerprints_tell_edited_from_other_texts(docs, texts):
    in_band = fingerprints.lexicon(docs)
    marks = {i: fingerprints.fingerprints([(t or "").encode()], in_band)[0] for i, t in texts}
    assert marks[0] == marks[900] == marks[901]
    assert fingerprints._alike(marks[0], marks[1]) > 0.6 > 0.2 > fingerprints._alike(marks[0], marks[10])


def test_language_and_quality_learn(spark):
    rng = np.random.default_rng(1)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "er", "ßt"]}
    make = lambda lang: " ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(60))
    rows = [(i, make(lang), lang) for i, lang in enumerate(["aa", "bb"] * 120)] + [(900, None, None), (901, "12 34", "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(docs, language_id.train(docs.filter("doc_id < 160"))).collect()
    assert np.mean([r.lang_pred == rows[r.doc_id][2] for r in found if 160 <= r.doc_id < 900]) > 0.95
    assert {r.lang_pred for r in found if r.doc_id >= 900} == {"und"}
    junk = docs.withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.regexp_replace("text", " ", "### ")).otherwise(F.col("text")))
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    scores = {r.doc_id: r.score for r in quality.score(junk, quality.train(junk.filter("doc_id < 160"), labels)).collect()}
    assert all((scores[i] > 0.3) == (i % 3 != 0) for i in range(160, 240)) and len(scores) == len(rows)


def test_main_text():
    page = (
        '<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies.</div>'
        "<article><h1>Title &amp; more</h1><p>First\n  <b>bold</b> text.<p>Second.</article>"
        '<section class="comments"><p>A reader wrote a long reply here, with a full stop.</p></section><aside><p>Related.</p></aside><footer>(c)</footer></body></html>'
    )
    assert main_text.main_text(page) == "Title & more\n\nFirst bold text.\n\nSecond."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav><a>x</a></nav>") == ""


def test_main_text_after_a_script_with_a_less_than_sign():
    page = "<script>for(i=0;i<n;i++){f(i)}</script><article><p>The text.</p></article><script>if(a<b)g()</script><noscript><style>a<b</style></noscript><main>More.</main>"
    assert main_text.main_text(page) == "The text.\n\nMore."


@pytest.mark.parametrize("wrapper", ['body class="has-sidebar"', 'body class="sidebar"', 'div class="page with-comments"', 'div class="layout sidebar"', "form"])
@pytest.mark.parametrize("tag", ["article", "main"])
def test_main_text_inside_a_wrapper_named_after_its_surroundings(wrapper, tag):
    comments = '<section class="comments"><article><p>A reply, with a full stop.</p></article></section>'
    page = f"<{wrapper}><{tag}><p>The text of the page is longer than a reply.</p></{tag}>{comments}<aside><p>Related.</p></aside></{wrapper.split()[0]}>"
    assert main_text.main_text(page) == "The text of the page is longer than a reply."


@pytest.mark.parametrize("opening, text", [
    ('<article class="post category-social"><p>', "The text."),
    ('<article><div class="entry-content share-enabled"><p>', "The text."),
    ("<article><p title=it's>", "The text."),
    ('<article><blockquote class="reply"><p>', "The text."),
    ("<article><p><math><mi>x</mi><mo>=</mo><mn>1</mn></math> ", "x=1 The text."),
    ('<article><p title="a > b" data-x = \'"\'>', "The text."),
])
def test_main_text_keeps_articles_with_odd_attributes(opening, text):
    assert main_text.main_text(f"<nav><a>Home</a></nav>{opening}The text.</p></article><footer>(c)</footer>") == text


def test_minimum_cut_is_the_cheapest_labelling():
    rng = np.random.default_rng(3)
    for _ in range(200):
        n = int(rng.integers(1, 9))
        source, sink = rng.integers(0, 9, (2, n)).astype(float).tolist()
        ties = [(int(a), int(b), float(w)) for a, b, w in rng.integers(0, 9, (2 * n, 3)) % [n, n, 6] if a % n != b % n]
        cost = lambda side: sum(k if s else c for s, c, k in zip(side, source, sink)) + sum(w for a, b, w in ties if side[a] != side[b])
        cheapest = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(main_text.minimum_cut(source, sink, ties)) == pytest.approx(cheapest)
