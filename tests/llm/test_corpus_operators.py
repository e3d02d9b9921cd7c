"""Corpus operators against brute force, exact round trips and held-out labels, on small odd rows."""

import collections
import hashlib
import os
import re
import sys
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapeline.llm import (
    exact_search, main_text, mixing, near_duplicates, packing, quality, secret_scan, token_files, toxicity, warc,
)
from tapeline.llm.storage import Workspace
from tapeline.llm.tokens import tokenizer_file

WORDS = [f"w{i}" for i in range(400)]
# Texts, and the credentials in them, are made up for these tests.
TEXTS = [
    (1, " ".join(WORDS[:100])), (2, " ".join(WORDS[:99]) + " other"), (3, " ".join(WORDS[:100]).upper()),
    (4, None), (5, ""), (6, " \n\t "), (7, "one two"), (8, "one  TWO"), (7, "one two"), (None, "one two"),
    (9, " ".join(WORDS * 60)), (10, "é́x  <|endoftext|> ’s\x1c y\x85 z　 w...\n, a , b . \n" * 3),
    (11, "token: secret: abcdefgh AKIA" + "A" * 20 + " http://é.example.com/ " + "aB3/" * 10 + ' "' + "f" * 40 + '"'),
    (12, "é" * 400 + 'PassWord="abcdefgh1"  ' + "z" * 1000 + " 10.0.0.1"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd documents with a column whose name the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", f"s{len(t or '') % 3}" if i != 5 else None, n)
                                  for n, (i, t) in enumerate(TEXTS)],
                                 "doc_id long, text string, lang string, source string, kept int").repartition(3)


def _set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(rows):
    root = {i: i for i, _ in rows}
    for _ in rows:
        for i, a in rows:
            for j, b in rows:
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_near_duplicates_match_brute_force_whatever_the_block_size(spark):
    random = np.random.default_rng(3)
    rows = [(i, t) for i, t in TEXTS if i is not None]
    for family in range(4):  # chains of edits, whose ends are no longer similar
        words = [f"f{family}-{n}" for n in range(60)]
        for i in range(15):
            words[random.integers(60)] = f"x{family}-{i}"
            rows.append((1000 + 100 * family + (7 * i) % 15, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    expected = _components([(i, _set(t)) for i, t in dict(rows).items()])
    for block in (near_duplicates.BLOCK_SHINGLES, 150):
        found = near_duplicates.duplicate_groups(docs, block).collect()
        assert len(found) == len(rows)
        assert {r.doc_id: r.component_id for r in found} == expected
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_links_in_a_block_join_what_is_similar():
    random = np.random.default_rng(8)
    for _ in range(100):
        bases = [random.integers(0, 60, random.integers(1, 30)) for _ in range(4)]
        sets = []
        for _ in range(random.integers(1, 50)):
            words = bases[random.integers(4)].copy()
            words[random.integers(len(words))] = random.integers(0, 80)
            sets.append(np.unique(words).astype(np.uint64))
        ids = random.permutation(len(sets))
        root = {int(i): int(i) for i in ids} | dict(near_duplicates.link_members(ids, sets))
        assert root == _components([(int(i), set(x.tolist())) for i, x in zip(ids, sets)])


def test_families_of_different_documents_are_compared_in_bounded_blocks(spark, monkeypatch):
    # Made-up documents that share a template, each with an ending of its own.
    template = " ".join(WORDS[:90])
    rows = [(i, f"{template} " + " ".join(f"d{i // 2}-{n}" for n in range(25))) for i in range(120)]
    rows = [(i, t + (" end" if i % 2 else "")) for i, t in rows]
    largest, confirmed = [], near_duplicates._confirmed

    def observed(members, texts):
        largest.append(members.groupBy("family", "block").count().agg(F.max("count")).first()[0])
        return confirmed(members, texts)

    monkeypatch.setattr(near_duplicates, "_confirmed", observed)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.duplicate_groups(docs, 2_000).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in rows}
    assert len(largest) == 2 and largest[1] < 75


def test_one_document_of_each_group_stays(docs):
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 9, 10, 11, 12]


def test_secret_spans_match_a_plain_search(docs):
    patterns = [("assign", r"""(?:(?ia:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                           r"([A-Za-z0-9+/_.=-]+)", 1, 8),
                ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]
    found = secret_scan.with_spans(docs).select("row.*", secret_scan.span_list(F.col("spans")).alias("s")).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        spans = [(m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, p, group, least) in enumerate(patterns)
                 for m in re.finditer(p, row.text or "") if len(m[group]) >= least]
        assert [s for s in row.s.split(",") if s[:3] in ("ass", "acc", "hex")] == [s for _, _, s in sorted(spans)]
    by_id = {r.doc_id: r.s for r in found}
    assert "value:" in by_id[11] and "endpoint:" in by_id[11]
    assert "endpoint:" not in by_id[12]  # too far from the password


def test_secrets_are_masked_and_nothing_else_changes(docs):
    masked = secret_scan.mask_secrets(docs)
    assert masked.columns == docs.columns
    texts = {r.kept: r.text for r in masked.collect()}
    assert len(texts) == len(TEXTS)
    assert texts[13] == "é" * 400 + '[secret]"  ' + "z" * 1000 + " 10.0.0.1"
    assert all(texts[n] == TEXTS[n][1] for n in range(12))


@pytest.mark.parametrize("weights", [
    {"a": 0.5, "b": 0.2, "c": 0.3}, {"a": 3.0, "b": 2 ** 0.5, "c": 0.3, None: 1.0},
])
def test_each_source_stays_within_a_block_of_its_exact_weight(spark, weights):
    names = list(weights)
    rows = [(i, names[i % 7 % len(names)], 50 + i % 90 if i % 50 else None) for i in range(1200)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, slot int")
    given = spark.createDataFrame(list(weights.items()), "source string, weight double")
    mixed = mixing.mix_sources(docs, F.col("slot"), given, block_chars=40, segment_slots=64)
    found = mixed.select("row.doc_id", "row.source", "slot", "released", "due").collect()
    assert {r.doc_id for r in found} == {r[0] for r in rows}
    assert all(r.released <= r.slot < r.due for r in found)

    work = Workspace(spark, "test")
    volumes = spark.createDataFrame([(n, 1500) for n in names], "source string, blocks long")
    shares = work.keep(mixing.source_shares(volumes, given), "shares")
    sources = {r.i: r.source for r in shares.collect()}
    total = sum(r.share for r in shares.collect())
    exact = {r.source: r.share for r in shares.collect()}
    assert all(abs(exact[s] / total - w / sum(weights.values())) < 2e-9 for s, w in weights.items())
    order = mixing.deadline_order(shares, work, 64).orderBy("slot").collect()
    assert [r.slot for r in order] == list(range(len(order))) and len(order) > 20 * 64
    done = collections.Counter()
    for r in order:
        assert r.turn == done[sources[r.i]]
        done[sources[r.i]] += 1
        assert all(abs(done[s] * total - (r.slot + 1) * w) < total for s, w in exact.items())
    assert min(done.values()) >= 1500


def test_sources_without_weight_get_one_pass_and_tiny_ones_few(spark):
    rows = [(i, "large" if i else "tiny", "x" * 3000) for i in range(3000)] + [(9999, None, None), (9998, "none", "y")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mixing.in_mixed_order(docs)
    assert mixed.columns == docs.columns
    times = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert times.keys() == {r[0] for r in rows}
    assert times[0] <= 5 and times[9999] <= 10 and times[9999] % 2 == 0
    given = spark.createDataFrame([("large", 1.0), ("tiny", 0.0), ("none", None)], "source string, weight double")
    times = {r.doc_id: r["count"] for r in mixing.in_mixed_order(docs, given).groupBy("doc_id").count().collect()}
    assert times.keys() == {r[0] for r in rows} and times[0] <= 2 and times[9998] <= 4


def test_pieces_fill_sequences_without_gaps(docs):
    work = Workspace(docs.sparkSession, "test")
    pieces = work.keep(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), 0, 256), "pieces")
    placed = packing.place_pieces(pieces, 256).toPandas().sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id").length.cumsum()
    assert (ends - placed.length == placed.offset).all() and ends.max() <= 256
    assert len(placed) == pieces.count()
    assert placed.sequence_id.nunique() <= -(-placed.length.sum() // 256) + 1


def test_pieces_are_passed_on_in_small_batches():
    rows = [(i, 0, 0, 2_048, bytes(8_192)) for i in range(2_000)]
    batches = list(packing.piece_batches(iter(rows)))
    assert max(b.nbytes for b in batches) < 4 << 20
    assert [tuple(r.values()) for b in batches for r in b.to_pylist()] == rows


def test_exact_complements_come_first():
    plan = packing.plan_sequences({60: 2, 40: 1, 25: 1, 15: 1, 100: 3, 7: 1}, 100)
    used = collections.Counter(x for pattern, n in plan for x in pattern * n)
    assert used == {60: 2, 40: 1, 25: 1, 15: 1, 100: 3, 7: 1}
    assert sum(n for _, n in plan) == 6 and all(sum(p) <= 100 for p, _ in plan)


def test_triples_are_found_when_the_first_pair_of_a_sum_is_used_up():
    plan = packing.plan_sequences(dict.fromkeys([95, 5, 50, 33, 27, 25, 20, 18, 12], 1), 100)
    assert (50, 12, 18, 20) in [(p[0], *sorted(p[1:])) for p, _ in plan]


def _best_fit_decreasing(pieces, capacity):
    rooms = []
    for x in sorted(pieces, reverse=True):
        fits = [r for r in rooms if r >= x]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - x)
    return len(rooms)


def test_never_more_sequences_than_best_fit_decreasing():
    random = np.random.default_rng(11)
    for trial in range(60):
        capacity = int(random.integers(20, 120))
        most = capacity if trial % 2 else capacity // 3
        pieces = random.integers(1, most + 1, random.integers(1, 300)).tolist()
        histogram = collections.Counter(pieces)
        plan = packing.plan_sequences(dict(histogram), capacity)
        used = collections.Counter()
        for pattern, times in plan:
            assert times > 0 and sum(pattern) <= capacity
            used.update({x: n * times for x, n in collections.Counter(pattern).items()})
        assert used == histogram
        plain = _best_fit_decreasing(pieces, capacity)
        assert sum(times for _, times in packing.best_fit(dict(histogram), capacity)) == plain
        assert sum(times for _, times in plan) <= plain


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_librarys_plain_call(name):
    from tokenizers import Tokenizer

    from tapeline.llm.tokens import token_ids

    texts = [t or "" for _, t in TEXTS] + ["a<|endoftext|>b", "x <|endoftext|>. y", "<|EndOfText|> Z", "<|startoftext|>"]
    plain = Tokenizer.from_file(tokenizer_file(name))
    expected = [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert list(token_ids(iter(texts), tokenizer_file(name))) == expected


def test_memory_for_known_words_is_bounded():
    from tapeline.llm.tokens import WordCache

    cache = WordCache(tokenizer_file("word_bpe_49k.json"))
    for start in range(0, 500_000, 100_000):
        text = "".join(f" {i:x}" for i in range(start, start + 100_000))  # made up: no word occurs twice
        ids, = cache.encode([text])
        assert ids == np.array(cache.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    known = cache.known
    assert known and sys.getsizeof(known) + sum(map(sys.getsizeof, (*known, *known.values()))) < 50e6


def test_token_files_return_the_tokenizers_ids(docs):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    found = sorted(token_files.token_archive(docs, path, 2).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((i for i, _ in TEXTS), key=lambda i: i or 0)
    expected = collections.Counter(
        (i, np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes()) for i, t in TEXTS)
    assert collections.Counter((r.doc_id, bytes(r.ids)) for r in found) == expected
    assert [r.start for r in found] == [0, *np.cumsum([len(r.ids) // 4 for r in found])[:-1]]


def test_ranks_of_all_lengths_survive_coding():
    ranks = np.array([0, 255, 256, 65_535, 65_536, 1 << 24, (1 << 32) - 1, 3], np.uint32)
    control, data, _ = token_files.encode_ranks(ranks)
    assert len(data) == 1 + 1 + 2 + 2 + 3 + 4 + 4 + 1
    assert (token_files.decode_ranks(control, data, 7) == ranks[:7]).all()


def test_archives_round_trip_and_do_not_depend_on_partitions(spark, scratch):
    pages = [(i, f"http://a.example/{i}", b"p%d" % (i % 5) * (50 if i % 2 else 900)) for i in range(60)]
    pages += [(None, None, b"x" * 2000), (3, "http://é b\r\n", b""), (6, "again", pages[6][2])]
    digests = []
    for parts in (1, 5):
        folder = f"{scratch}/{parts}"
        df = spark.createDataFrame(pages, "page_id long, url string, payload binary").repartition(parts)
        work = Workspace(spark, "test")
        manifest = work.keep(warc.write_archives(df, folder, shard_bytes=20_000, file_bytes=1_000), "m")
        found = warc.read_archives(manifest, folder).collect()
        assert sorted(r.payload_digest for r in found) == sorted(hashlib.sha1(p).hexdigest() for _, _, p in pages)
        largest = collections.defaultdict(int)
        for i, _, p in pages:
            largest[hashlib.sha1(p).hexdigest()] = max(largest[hashlib.sha1(p).hexdigest()], i or 0)
        for r in found:
            if r.record_type == "revisit":
                assert r.payload_bytes >= 1000 and r.refers_to == largest[r.payload_digest]
        names = sorted(os.listdir(folder))
        assert len(names) > 3 and not any(n.startswith("_") for n in names)
        digests.append([(n, zlib.crc32(open(f"{folder}/{n}", "rb").read())) for n in names])
    assert digests[0] == digests[1]


@pytest.mark.parametrize("shard_rows", [exact_search.SHARD_ROWS, 100])
def test_search_is_exact(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(exact_search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(exact_search, "SPAN_SHARDS", 3)
    random = np.random.default_rng(5)
    vectors = random.integers(-9, 9, (1500, 6)).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(2000, None), (2001, []), (None, [1] * 6), (2002, [1, 2])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = collections.defaultdict(list)
    for r in exact_search.top_products(df, df.where("vec_id % 100 = 0"), 7).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    usable = {i: np.array((v + [0] * 6)[:6]) for i, v in rows if i is not None and v}
    assert set(found) == {i for i in usable if i % 100 == 0}
    for q, best in found.items():
        scores = sorted((-int(v @ usable[q]), i) for i, v in usable.items() if i != q)[:7]
        assert best == [(i, -s) for s, i in scores]


def test_main_text_without_the_rest_of_the_page():
    page = ('<html><head><title>T</title><script>var a="</p>"</script></head><body><nav><a href="/">Home page</a></nav>'
            '<div class="ad">Buy this now</div><{0}><h1>Title</h1><p>One <b>b</b>ig &amp; <i>two</i>\n three.<p>Four five six.'
            '<div class="comments"><p>Nice text</p></div><p>Last words of the article.</{0}><footer>&copy; us</footer></body></html>')
    for tag in ("article", "main"):
        assert main_text.main_text(page.replace("{0}", tag), {}) == "Title One big & two three. Four five six. Last words of the article."
    assert [main_text.main_text(p, {}) for p in (None, "", "<p", "plain words")] == ["", "", "", "plain words"]


def test_main_text_around_long_asides():
    lead, middle, last = "lead " * 20, "text " * 100, "end " * 5
    aside = "<aside>" + "<p><a>buy this</a>" * 150 + "</aside>"
    for tag in ("article", "main"):
        page = f"<body><nav>menu</nav><{tag}><p>{lead}</p>{aside}<p>{middle}</p>{aside}<p>{last}</p></{tag}>{aside}<p>Imprint"
        assert main_text.main_text(page, {}) == (lead + middle + last).strip()


def test_main_text_where_the_rest_of_the_page_is_longer(spark):
    page = ('<html><body class="no-sidebar"><div class="wrap"><div class="x1"><ul><li>{0}</ul></div>'
            '<{1}><p>Article {2} begins.<ul><li>It has a list.</ul></{1}></div><div class="x2">{0}</div></body></html>')
    pages = [page.format("other words " * 50, "article", i) for i in range(8)]
    weights = main_text.learn_weights(spark.createDataFrame([(p,) for p in pages], "html string"))
    assert weights["div.x1"] == weights["div.x2"] == -1 and not weights.keys() & {"html", "body", "div.wrap"}
    for tag in ("article", "section"):
        text = main_text.main_text(page.format("other words " * 50, tag, 9), weights)
        assert text == "Article 9 begins. It has a list."


def test_quality_measures_and_empty_tables(spark, docs):
    weights = quality.bucket_weights(docs, docs.where("doc_id = 1"))
    text = "a b c a b c\na b c a b c\n\n# x\n# x"
    assert quality.measure(text.encode(), weights)[:5] == (16, 16, 2, 2, 12)
    assert quality.repeated_words(b"a b c d a b c e".split()) == 6
    assert quality.measure(None, weights)[:5] == (0, 0, 0, 0, 0)
    empty = docs.limit(0)
    assert not quality.bucket_weights(empty, empty.select("doc_id")).any()
    assert near_duplicates.duplicate_groups(empty).count() == 0
    assert secret_scan.mask_secrets(empty).count() == 0
    assert mixing.in_mixed_order(empty).count() == 0
    assert token_files.token_archive(empty, tokenizer_file("byte_bpe_50k.json"), 2).count() == 0


def test_disguised_words_are_restored_and_labels_predict_held_out_documents(spark, data_root):
    from tapeline.llm.queries import document_toxicity

    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = toxicity.character_model(docs)
    for word in ("1d10t", "i d i o t", "i.d.i.o.t", "idiooot"):
        found = [toxicity.restore(m[0], model) for m in toxicity.DISGUISED.finditer(f"the {word}, and")]
        assert found == ["idiot"]
    scored = document_toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    held = scored.where("held_out").groupBy("toxic", "predicted").count().collect()
    n = {(r.toxic, r.predicted): r["count"] for r in held}
    assert n[1, 1] / (n[1, 1] + n.get((1, 0), 0)) > 0.85
    assert n.get((0, 1), 0) / (n[0, 0] + n.get((0, 1), 0)) < 0.02


def test_few_and_rare_toxic_labels_are_enough_to_learn_from(spark):
    # Made-up texts: each toxic one has two of three insults.
    random = np.random.default_rng(11)
    insults = ["moron scum", "scum idiot", "idiot moron"]

    def text(i, toxic):
        words = random.choice([f"w{chr(97 + a)}{chr(97 + b)}" for a in range(26) for b in range(26)], 30)
        return " ".join([*words, insults[i % 3] if toxic else ""])
    for toxic, clean, bound in ((9, 55, 15_000), (9, 900, 300)):
        rows = [(i, text(i, i < toxic), int(i < toxic)) for i in range(toxic + clean)]
        labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
        docs, labels = labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic")
        words = toxicity.telling_words(docs, labels, toxicity.character_model(docs), clean_sample=bound)
        assert words.keys() >= {"moron", "scum", "idiot"} and min(words.values()) >= 0.3
        assert len(words) <= 5


def test_disguised_insults_count_only_through_restoration(spark, data_root, monkeypatch):
    # Made-up texts: insults are plain in the labelled ones and disguised in the new ones.
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text")
    model = toxicity.character_model(docs)
    plain = [f"people met near the river on day {i} and talked" for i in range(200)]
    labelled = spark.createDataFrame([(i, t + (" you idiot" if i < 40 else ""), int(i < 40))
                                      for i, t in enumerate(plain)], "doc_id long, text string, toxic int")
    words = toxicity.telling_words(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"), model)
    hidden = [f"they called the neighbour an {w} again" for w in ("1d10t", "i d i o t", "i.d.i.o.t", "idiooot")]
    clean = ["the bus 1d10 left at 10.15", "a b c d e is how it begins"]
    new = spark.createDataFrame([(t,) for t in hidden + clean], "text string")
    scores = {r.text: r.score for r in new.select("text", toxicity.toxicity(new["text"], words, model).alias("score")).collect()}
    assert all(scores[t] >= 0.3 for t in hidden) and all(scores[t] < 0.3 for t in clean)
    monkeypatch.setattr(toxicity, "DISGUISED", re.compile("(?!)"))
    assert not any(words.keys() & toxicity.features(t, model, {}) for t in hidden)


def test_blocks_with_meaningless_names_are_told_apart_by_learned_weights(spark):
    page = ('<html><body><div class="k1">Offers {0} today only</div>{1}<div class="k2">The dam was finished in year {0}.'
            '</div>{2}<div class="k3">More {0} from us</div></body></html>')
    pages = spark.createDataFrame([(i, page.format(i, "<article>", "</article>")) for i in range(20)],
                                  "page_id long, html string")
    weights = main_text.learn_weights(pages)
    unmarked = page.format(1950, "", "")
    assert main_text.main_text(unmarked, weights) == "The dam was finished in year 1950."
    assert "Offers" in main_text.main_text(unmarked, {})
