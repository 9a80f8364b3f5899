"""Corpus operators on small made-up rows, against plain-Python versions of what they compute."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sabia.llm import (common, decontaminate, exact_dedup, jaccard_join, language, mixing, ppm, quality,
                       repeats, toxicity, url_filter)

DOCS = "doc_id long, text string, lang string, source string, score string"
# Invented words; none of the texts below is real.
RNG = random.Random(7)
WORDS = ["".join(RNG.choice("abdeilmnorstu") for _ in range(RNG.randint(2, 8))) for _ in range(400)]


def prose(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


def odd_rows() -> list[tuple]:
    base = prose(120, 1)
    near = base.split()
    near[60] = "changed"
    return [
        (1, base, "en", "a", "x"), (2, base, "en", "a", None), (3, " ".join(near), None, "b", "x"),
        (4, None, "en", None, "x"), (5, "", "de", "a", "x"), (6, "one two", "en", "b", "x"),
        (7, "one  two\n", "en", "b", "x"), (8, prose(3000, 2), "en", "c", "x"),
        (9, "été " * 80, "fr", "c", "x"), (10, prose(90, 3) + " " + base, "en", "c", "x"),
        (11, "\t \n", "en", "a", "x"), (12, "A one TWO", "en", "a", "x"),
    ]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_duplicates(spark, odd, none):
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(odd).collect()}
    groups: dict[str, list] = {}
    for doc_id, text, *_ in odd_rows():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((doc_id, text or ""))
    for plain, rows in groups.items():
        keep = min(rows, key=lambda r: (-len(r[1]), r[0]))[0]
        for doc_id, _ in rows:
            r = got[doc_id]
            assert (r.keep_id, r.group_size, r.kept) == (keep, len(rows), doc_id == keep)
            assert r.text_sha256 == hashlib.sha256(plain.encode()).hexdigest()
    many = spark.createDataFrame([(i, "same" if i % 2 else f"t{i}") for i in range(600)],
                                 "doc_id long, text string")
    assert exact_dedup.exact_duplicates(many).where("group_size = 300 AND keep_id = 1").count() == 300
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_similar_texts_match_all_pairs(spark, odd, none):
    rows = [(r[0], r[1]) for r in odd_rows()]
    for i in range(60):  # chains of texts that drift apart step by step
        words = prose(60, 100 + i // 12).split()
        words[:i % 12] = ["new"] * (i % 12)
        rows.append((100 + i, " ".join(words)))
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in jaccard_join.similar_texts(docs, 4, 85).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}
    assert jaccard_join.similar_texts(none).count() == 0


def test_similar_texts_of_repeated_rows(spark):
    # Many texts that differ from one another in a few words, so some links aren't found at first.
    draw, rows = random.Random(11), []
    for i in range(240):
        words = prose(60, 300 + i % 4).split()
        for at in draw.sample(range(60), 2):
            words[at] = draw.choice(WORDS)
        rows.append((i, " ".join(words)))
    once, twice = (
        {r.doc_id: r.component_id for r in jaccard_join.similar_texts(
            spark.createDataFrame(each, "doc_id long, text string"), 3, 80).collect()}
        for each in (rows, rows * 2))
    assert len(set(once.values())) < len(rows)
    assert twice == once


def test_repeats_match_every_string(odd, none):
    rows = [(r[0], (r[1] or "").encode()) for r in odd_rows()]
    seen = Counter(t[k:k + 200] for _, t in rows for k in range(len(t) - 199))
    got = {r.doc_id: r for r in repeats.without_repeats(odd).collect()}
    for doc_id, text in rows:
        gone = [False] * len(text)
        for k in range(len(text) - 199):
            if seen[text[k:k + 200]] > 1:
                gone[k:k + 200] = [True] * 200
        assert got[doc_id].n_removed == sum(gone)
        assert got[doc_id].kept == bytes(b for b, g in zip(text, gone) if not g)
    assert repeats.without_repeats(none).count() == 0


def test_repeats_of_a_run_with_many_surroundings(spark):
    # One passage in ever new surroundings, some of which are copied whole or in part.
    passage = prose(20, 70)
    rows = [(i, prose(40, 100 + i % 50) + " " + passage + " " + prose(40, 200 + i % 30))
            for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held, counted = ({r.doc_id: r for r in repeats.without_repeats(docs, max_held=n).collect()}
                     for n in (5000, 0))
    assert held == counted
    strings = Counter(text[i:i + 200] for _, text in rows for i in range(len(text) - 199))
    for i, text in rows:
        gone = {k for j in range(len(text) - 199) if strings[text[j:j + 200]] > 1
                for k in range(j, j + 200)}
        assert counted[i].kept == "".join(c for k, c in enumerate(text) if k not in gone).encode()


def test_repeats_of_texts_that_share_an_id(spark):
    passage = prose(60, 80)
    rows = [(1, passage + prose(40, 81)), (1, prose(100, 82)), (None, prose(30, 83) + passage),
            (None, prose(100, 84)), (2, prose(90, 85))]
    got = {r.kept: r.n_removed for r in repeats.without_repeats(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    size = len(passage)
    assert got == {rows[0][1][size:].encode(): size, rows[2][1][:-size].encode(): size,
                   **{text.encode(): 0 for _, text in (rows[1], rows[3], rows[4])}}


def test_repeats_shuffle_texts_once_and_never_join_strings(spark):
    docs = spark.createDataFrame([(i, prose(60, 90 + i % 3)) for i in range(6)], "doc_id long, text string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = repeats.without_repeats(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("ReusedExchange") == 1
    assert re.findall(r"(\w+Join) \[(\w+)#", plan) == [("SortMergeJoin", "id")] * 2


def test_words_of_accented_texts_are_found_fast():
    assert language.words_of("L'été e\u0301té x² ½ a①b \u0301c हिन्दी") \
        == ["l", "été", "e\u0301té", "x", "a", "b", "c", "हिन्दी"]
    text = "où était le château " * 100_000
    start = time.process_time()
    assert len(language.words_of(text)) == 400_000
    assert time.process_time() - start < 2


def test_contained_items(spark, odd, none):
    items = spark.createDataFrame([(1, prose(120, 1).upper()), (2, prose(30, 55)), (3, None),
                                   (4, "one two"), (4, "one two")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.contained_items(odd, items).collect()}
    assert got == {(1, 1), (2, 1), (3, 1), (10, 1), (6, 4), (7, 4), (12, 4)}
    assert decontaminate.contained_items(none, items).count() == 0
    assert decontaminate.contained_items(odd, items.limit(0)).count() == 0


def test_mix_reaches_targets(spark, odd, none):
    rows = [(i, "w " * (1 + i % 9), f"s{i % 5}" if i % 7 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs).collect()
    assert len(mixed) == 3000 and all(r.taken <= 3 * r["size"] for r in mixed)
    taken, target, size = Counter(), {}, {}
    for r in mixed:
        taken[r.source] += r.taken
        target[r.source], size[r.source] = r.target, r.source_size
    assert math.isclose(sum(target.values()), sum(size.values()))
    weights = dict(zip([*(f"s{i}" for i in range(5)), None], [5, 2, 1, 5, 2, 1]))
    free = {target[s] / weights[s] for s in size if target[s] < 3 * size[s] - 1e-6}
    assert max(free) - min(free) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 9 for s in size)
    order = [r.position for r in mixing.training_order(docs).collect()]
    assert order == sorted(order) and 0 <= order[0] and order[-1] <= 1
    assert {r.doc_id for r in mixing.mix_sources(odd).where("taken = 0 AND size = 0").collect()} \
        == {4, 5, 11}
    assert mixing.mix_sources(none).count() == 0 == mixing.training_order(none).count()


def test_mix_follows_the_weights_over_time(spark):
    rows = [(i, "w " * (1 + i % 9), f"s{i % 3}") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs).collect()
    # The rows come as the run first reads them, with those that it never reads at the end.
    firsts = [(r.first_position is None, r.first_position or 0.0) for r in mixed]
    assert firsts == sorted(firsts) and firsts[-1][0]
    assert all(r.taken == len(r.positions) * r["size"] and r.positions == sorted(r.positions) for r in mixed)
    for source, ramp in zip(("s0", "s1", "s2"), mixing.RAMPS):
        target = next(r.target for r in mixed if r.source == source)
        for time in (0.25, 0.5, 0.75, 1.0):
            read = sum(r["size"] * sum(p <= time for p in r.positions) for r in mixed if r.source == source)
            assert abs(read - target * ((1 - ramp) * time + ramp * time * time)) <= 9
    assert sorted(p for r in mixed for p in r.positions) \
        == [r.position for r in mixing.training_order(docs).collect()]


def test_training_order_keeps_every_column(spark):
    rows = [(i, "w " * 9, "a", i, i * 2, i * 3, i * 4) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _id long, _position long, "
                                       "at long, row long")
    ordered = mixing.training_order(docs).collect()
    assert {tuple(r)[:7] for r in ordered} == set(rows)
    assert [r.position for r in ordered] == sorted(r.position for r in ordered)


def test_written_texts_leave_memory_in_small_groups(spark, scratch):
    common.small_batches(spark)
    text = F.concat(*[F.sha2(F.concat_ws("-", "id", F.lit(i)).cast("binary"), 512) for i in range(10)])
    spark.range(0, 40_000, 1, 1).select(text.alias("text")).write.parquet(f"{scratch}/texts")
    file, = pq.ParquetDataset(f"{scratch}/texts").files
    groups = pq.ParquetFile(file).metadata
    assert groups.num_rows == 40_000
    assert max(groups.row_group(i).total_byte_size for i in range(groups.num_row_groups)) < 24 << 20


def test_url_verdicts(spark):
    urls = ["http://a.example.org/es/1", "https://EXAMPLE.org/en/12?x#y", "http://b.org/q",
            "http://x.com/de/9", "http://x.com/fr/", "http://org", "ftp", None,
            "http://www.listed.net/p/?q=1", "http://listed.net/other", "http://notexample.org/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("listed.net/p",), (None,), ("listed.net/p",)], "canonical string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in url_filter.judge_urls(pages, listed).collect()}
    assert got == {
        0: ("a.example.org", "/es/1", "example.org/es/", "block"),
        1: ("example.org", "/en/12", "example.org/en/1", "block"), 2: ("b.org", "/q", "org/", "allow"),
        3: ("x.com", "/de/9", "com/de/", "block"), 4: ("x.com", "/fr/", "com/fr/", "allow"),
        5: ("org", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("www.listed.net", "/p/", None, "block"), 9: ("listed.net", "/other", None, "allow"),
        10: ("notexample.org", "/es/", "org/", "allow")}


def test_byte_model_is_a_distribution_and_base_score_is_exact(odd, none):
    text = b"abracadabra abracad\n"
    codes = Counter()
    for k in range(ppm.ORDER + 1):
        for i in range(len(text)):
            codes[k, (b"\n" * ppm.ORDER + text)[i + ppm.ORDER - k:i + ppm.ORDER + 1]] += 1
    grams = []
    for k in range(ppm.ORDER + 1):
        own = {int.from_bytes(g, "big"): n for (o, g), n in codes.items() if o == k}
        grams.append((ppm.np.array(list(own)), ppm.np.array(list(own.values()))))
    model = ppm.ByteModel(grams)
    for start in (b"", b"abrac", b"zz", b"ra"):
        total = sum(10 ** (model.score(start + bytes([b])) - model.score(start)) for b in range(256))
        assert total == pytest.approx(1, abs=1e-3)
    rows = [(r[0], (r[1] or "").encode().lower().split() + [b""]) for r in odd_rows()]
    got = {r.doc_id: r for r in ppm.text_scores(odd, max_common=5).collect()}
    words = Counter(w for i, t in rows if not got[i].held_out for w in t)
    n, v = sum(words.values()), len(words)
    for i, tokens in rows:
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (
            len(tokens), sum(w in words for w in tokens), n)
        assert got[i].base_score == pytest.approx(
            sum(math.log10((words[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens))
    assert ppm.text_scores(none).count() == 0


def test_rare_contexts_count_however_few_the_tasks_hold(odd):
    def scores(**bounds):
        return {r.doc_id: r.score for r in ppm.text_scores(odd, **bounds).collect()}

    whole = scores()
    for max_grams in (0, 50, 1000):
        assert scores(max_grams=max_grams) == pytest.approx(whole, rel=1e-6)
    assert scores(max_grams=50, max_common=5, block_size=100) == pytest.approx(whole, rel=1e-6)


def test_texts_ask_once_for_the_rare_words_and_bytes_they_share():
    block = ppm._Block()
    for i in range(50):
        block.add((i, False, 3, 1, -1.0, -2.0), [b"rare", b"rarer"], ppm.np.array([7, 5, 7], ppm.np.uint64))
    row = block.row().to_pylist()[0]
    assert (row["words"], row["grams"]) == ([b"rare", b"rarer"], [5, 7])
    assert (row["word_at"], row["gram_at"]) == ([0, 1] * 50, [1, 0, 1] * 50)
    assert [doc["doc_id"] for doc in row["docs"]] == list(range(50))


def test_toxicity_catches_misspellings_and_spares_quotation():
    matcher = toxicity.Matcher(["blortface", "grunk*"], frozenset({"blortfac"}))  # made-up insults
    for word, hit in {"blortface": 0, "blrtface": 1, "blortfacee": 1, "blorxface": 1, "lortface": 1,
                      "grunkling": 0, "blortfac": None, "brtface": None, "face": None}.items():
        found = matcher.find(word)
        assert (found and found[1]) == hit, word
    weights = lambda text: [w for _, _, w in toxicity.hits(text, matcher)]
    assert weights("you are a blortface, all of you") == [1.0]
    assert weights('the text has "blortface" in it') == [toxicity.QUOTED_WEIGHT]
    assert weights(None) == weights("") == []


def test_toxicity_and_quality_learn_from_labels(spark, odd, none):
    rows = [(i, prose(40, i) + (" zorgblat" if i % 4 == 0 else "") + (" ### $$$" * 20 if i % 3 == 0
                                                                     else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0), int(i % 4 == 0)) for i in range(400)],
                                   "doc_id long, quality int, toxic int")
    held = toxicity.toxic_documents(docs, labels).where("held_out").collect()
    assert held and all(r.predicted == (r.doc_id % 4 == 0) for r in held)
    drawn = quality.resample_by_quality(docs, labels, 0.5).collect()
    assert sum(r.selected for r in drawn) == 200
    assert sum(r.selected for r in drawn if r.doc_id % 3 == 0) < 20
    for empty in (odd, none):
        assert toxicity.toxic_documents(empty, labels.limit(0)).where("score > 0").count() == 0
        assert quality.resample_by_quality(empty, labels.limit(0)).count() == empty.count()


def test_rare_languages_are_learnt_beside_frequent_ones(spark):
    # made-up texts: one language has a hundred times the words of the other
    text = "the green house stands near the old river"
    docs = spark.createDataFrame(
        [(i, text, "en") for i in range(500)]
        + [(i, "stary dom stoi przy rzece", "pl") for i in range(500, 505)], "doc_id long, text string, lang string")
    room = len({group for word in text.split() for group in language.letter_groups(word)})
    model = language.learn_languages(docs, max_groups=room + 1)
    assert model["langs"] == ["en", "pl"]
    got = docs.select("lang", language.label_languages(model)(F.col("text"))["lang"].alias("found")).distinct()
    assert sorted(tuple(r) for r in got.collect()) == [("en", "en"), ("pl", "pl")]


def test_languages_of_mixed_text(spark, none):
    # Two invented languages that differ in their letters.
    one = ["bala", "mabala", "lamba", "balamba", "alabama"]
    two = ["tusik", "kisut", "sukit", "tiksus", "kutis"]
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choices(one if i % 2 else two, k=30)), "xa" if i % 2 else "xb")
            for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    held = language.document_languages(docs).where("held_out").collect()
    assert held and all(r.lang_pred == ("xa" if r.doc_id % 2 else "xb") for r in held)
    model = language.learn_languages(docs)
    text = " ".join(one * 4 + two * 6)
    [spans] = language.Labeller(model).spans([text])
    cut = text.index("tusik")
    assert spans == [(0, cut, "xa"), (cut, len(text), "xb")]
    odd_texts = spark.createDataFrame([(1, None, None), (2, "12 --", None), (3, "", "xa"), (4, "½ ①", None)],
                                      "doc_id long, text string, lang string")
    assert {r.lang_pred for r in language.document_languages(odd_texts).collect()} == {"und"}
    signs = language.document_languages(docs.unionByName(
        spark.createDataFrame([(999, "½ ① ²", None)], "doc_id long, text string, lang string")))
    assert signs.where("doc_id = 999").first().lang_pred == "und"
    assert language.document_languages(none).count() == 0


def test_languages_of_every_run_of_letters(spark):
    # Invented languages; the third writes vowels as marks, and differs from the fourth only in these.
    words = {"xa": ["bala", "mabala", "lamba"], "xb": ["tusik", "kisut", "sukit"],
             "xc": ["कि", "मि", "लि"], "xd": ["कु", "मु", "लु"]}
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choices(words[lang], k=30)), lang)
            for i, lang in enumerate(list(words) * 50)]
    model = language.learn_languages(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    unspaced = "，".join(words["xa"] * 3 + words["xb"] * 4)
    marked = [" ".join(words[lang] * 5) for lang in ("xc", "xd")]
    quoted = " ".join(words["xa"] * 3) + ' "' + " ".join(words["xb"] * 3)
    found = list(language.Labeller(model).spans([unspaced, *marked, quoted]))
    cut, quote = unspaced.index("tusik"), quoted.index('"')
    assert found == [[(0, cut, "xa"), (cut, len(unspaced), "xb")],
                     [(0, len(marked[0]), "xc")], [(0, len(marked[1]), "xd")],
                     [(0, quote, "xa"), (quote, len(quoted), "xb")]]


def test_best_path_may_avoid_the_language_of_the_best_total():
    model = {"langs": ["xa", "xb", "xc"], "groups": {}, "unseen": language.np.zeros(3)}
    labeller = language.Labeller(model, price=12.0)
    scores = language.np.array([[0.0, -3.0, -1.0]] * 8 + [[-3.0, 0.0, -1.0]] * 8)
    assert labeller.path(scores).tolist() == [0] * 8 + [1] * 8
    draw = language.np.random.default_rng(5)
    for _ in range(200):
        scores = draw.normal(0, 4, (5, 3))
        value = {path: scores[range(5), path].sum() - 12 * sum(a != b for a, b in zip(path, path[1:]))
                 for path in itertools.product(range(3), repeat=5)}
        assert value[tuple(labeller.path(scores).tolist())] == pytest.approx(max(value.values()))


def test_repeats_of_uniform_text(spark):
    rows = [(1, "-" * 300_000), (2, "ab" * 150), (3, "-" * 199 + "x" + prose(60, 9)), (3, None)]
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans) for r in repeats.without_repeats(
        spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(1, 300_000, 300_000, 1), (2, 300, 300, 1), (3, 0, 0, 0), (3, len(rows[2][1]), 0, 0)]


def test_counts_of_groups_never_hide_an_overlap():
    draw = jaccard_join.np.random.default_rng(4)
    for size in (0, 1, 300, 5000, 200_000):
        codes = draw.integers(-2 ** 62, 2 ** 62, size)
        codes[:size // 2] &= ~7  # some groups are much fuller than others
        codes = jaccard_join.np.unique(codes)
        for groups in (16, 256):
            [n], [counts] = jaccard_join.read_counts([jaccard_join.group_counts(codes, groups)])
            exact = jaccard_join.np.bincount(codes & (groups - 1), minlength=groups)
            assert n == len(codes) and (counts >= exact).all() and (counts <= exact * 1.01 + 1e-9 + exact.max() / 127).all()
