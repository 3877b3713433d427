"""Corpus operators against plain versions of the same job, on small invented texts
with nulls, empty and repeated rows."""

from __future__ import annotations

import gc
import hashlib
import os
import random
import re
import weakref
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import without_near_duplicates
from flowstats.llm import decontaminate, minhash, packing, personal, preferences, quality, queries, suffixes, token_counts
from flowstats.llm.blocks import blocks
from flowstats.llm.components import connected
from flowstats.llm.decontaminate import find_benchmark_items
from flowstats.llm.language import ByteTagger, identify_language, train_tagger
from flowstats.llm.lines import remove_repeated_lines
from flowstats.llm.tokens import WordEncoder
from flowstats.operators.sketch import keep_likely

WORDS = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("a", "e", "io", "urn", "é")]


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def _frame(spark, texts, schema="doc_id long, text string"):
    return spark.createDataFrame(list(enumerate(texts)), schema)


@pytest.fixture(scope="module")
def corpus():
    """Texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    texts = [_text(rng, rng.randint(30, 120)) for _ in range(40)]
    near = texts[0].split()
    near[3] = "changed"
    passage = _text(rng, 60)
    return [*texts, texts[1], " ".join(near), texts[2] + "\n" + passage, passage + " " + texts[3], passage,
            None, "", "", " \n", "one", "x" * 700, "ab" * 400]


@pytest.mark.parametrize("large_group", [suffixes.LARGE_GROUP, 3, 1])
def test_repeated_strings_match_brute_force(spark, corpus, monkeypatch, large_group):
    """Also where groups of few segments count as large and are divided by longer pieces."""
    monkeypatch.setattr(suffixes, "LARGE_GROUP", large_group)
    rng = random.Random(8)
    line = _text(rng, 30)[:195]                              # shared by texts that differ around it
    corpus = [*corpus, *(f"{rng.choice('abc')}x{line}{rng.choice(['yz', 'yes', 'no'])} {_text(rng, 9)}" for _ in range(40))]
    coded = [(t or "").encode() for t in corpus]
    seen = Counter(b[i:i + 200] for b in coded for i in range(len(b) - 199))
    got = {r["id"]: r for r in suffixes.remove_repeated_strings(_frame(spark, corpus)).collect()}
    assert len(got) == len(corpus)
    for i, b in enumerate(coded):
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 199):
            if seen[b[k:k + 200]] > 1:
                gone[k:k + 200] = True
        assert bytes(got[i]["kept"]) == bytes(np.frombuffer(b, np.uint8)[~gone]), i
        assert sum(s["end"] - s["start"] for s in got[i]["removed"]) == gone.sum()


def test_suffix_order_is_sorted():
    rng = np.random.default_rng(2)
    for _ in range(50):
        text = rng.integers(60, 63, 300).astype(np.uint8)
        wanted = np.arange(300) <= 290
        order = suffixes.suffix_order(text, wanted, 10)
        prefixes = [text.tobytes()[i:i + 10] for i in order]
        assert prefixes == sorted(prefixes) and len(order) == 291


def test_near_duplicates_match_all_pairs(spark, corpus):
    bags = []
    for t in corpus:
        w = (t or "").split()
        bags.append(Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter())
    label = list(range(len(corpus)))
    for a in range(len(corpus)):
        for b in range(a):
            both, either = sum((bags[a] & bags[b]).values()), sum((bags[a] | bags[b]).values())
            if (corpus[a] or "") == (corpus[b] or "") or either and both / either >= 0.8:
                label = [min(label[a], label[b]) if x in (label[a], label[b]) else x for x in label]
    got = {r["id"]: r["class"] for r in minhash.near_duplicates(_frame(spark, corpus)).collect()}
    assert got == dict(enumerate(label))
    assert minhash.near_duplicates(_frame(spark, [])).count() == 0


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    rng = random.Random(6)
    a, b, c, d, e = (_text(rng, 40) for _ in range(5))
    rows = [(None, a), (None, b), (7, c), (7, c), (7, d), (9, e), (None, e), (8, e + " more"), (None, a)]
    kept = without_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter(map(tuple, kept.collect())) == Counter([(None, a), (None, b), (7, c), (7, d), (8, e + " more")])


def test_close_pairs_are_found_among_texts_of_one_template(spark, monkeypatch):
    """Texts that all differ from one template share bands by the hundred. Each has one copy of
    similarity 0.80 to 0.85, and no other text is similar to it."""
    rng = random.Random(9)

    def changed(words: list[str], n: int) -> list[str]:
        places = set(rng.sample(range(len(words)), n))
        return [_text(rng, 3).replace(" ", "") if i in places else w for i, w in enumerate(words)]

    template, texts = [_text(rng, 2).replace(" ", "") for _ in range(150)], []
    for _ in range(300):
        texts.append(changed(template, 6))
        texts.append(changed(texts[-1], 3))
    compared, batches = [], minhash.cut_lineage
    monkeypatch.setattr(minhash, "cut_lineage", lambda s, df, job: compared.append(batches(s, df, job)) or compared[-1])
    got = {r["id"]: r["class"] for r in minhash.near_duplicates(_frame(spark, [" ".join(t) for t in texts])).collect()}
    assert sum(got[i] == got[i + 1] for i in range(0, 600, 2)) >= 0.9 * 300
    pairs = sum(table.count() for table in compared if table.columns == ["a", "b"])
    assert pairs < 600 * 60, "comparisons grow with texts, not with their 179,700 pairs"


def test_no_link_is_lost_in_a_crowd(spark, monkeypatch):
    """Texts that each differ from one template in a few places: some are only similar to a few
    others. Small blocks make the crowd span many of them."""
    monkeypatch.setattr(minhash, "HELD", 8)
    monkeypatch.setattr(minhash, "PASSING", 100)
    rng = random.Random(12)
    template, texts = [_text(rng, 2).replace(" ", "") for _ in range(200)], []
    for _ in range(400):
        places = set(rng.sample(range(200), rng.choice([3, 4, 5])))
        texts.append([_text(rng, 3).replace(" ", "") if i in places else w for i, w in enumerate(template)])
    bags = [{tuple(t[i:i + 5]) for i in range(196)} for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if label[a] != label[b] and len(bags[a] & bags[b]) >= 0.8 * len(bags[a] | bags[b]):
                label = [min(label[a], label[b]) if x in (label[a], label[b]) else x for x in label]
    got = {r["id"]: r["class"] for r in minhash.near_duplicates(_frame(spark, [" ".join(t) for t in texts])).collect()}
    assert got == dict(enumerate(label))


def test_likely_rows_hold_all_wanted(spark):
    rows, keys = spark.range(40_000), spark.range(0, 40_000, 20)
    kept = {r["id"] for r in keep_likely(rows, keys, "id").collect()}
    assert kept >= set(range(0, 40_000, 20)) and len(kept) < 2_000 + 38_000 / 20
    assert keep_likely(rows, keys.limit(0), "id").count() == 0


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(8)
    errors = []
    for _ in range(120):
        words = [f"{rng.random():.9f}" for _ in range(rng.choice([12, 80, 400]))] * rng.choice([1, 2, 6])
        other = words[:int(len(words) * rng.uniform(0.5, 1))]
        block = next(blocks(pa.array([" ".join(words), " ".join(other)])))
        a, b = minhash.signatures(2, *minhash.shingle_counts(block))
        bags = [Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for w in (words, other)]
        errors.append((a == b).mean() - sum((bags[0] & bags[1]).values()) / sum((bags[0] | bags[1]).values()))
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.06


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r["root"] for r in connected(links).collect()} == {0} and connected(links).count() == 199


def test_benchmark_items_are_found(spark, corpus):
    rng = random.Random(9)
    items = [_text(rng, 20), _text(rng, 35), "too short", None]
    docs = [*corpus, f"{corpus[4]}\n{items[0].upper().replace('É', 'é')} {corpus[5]}", items[1], f"Before {items[1]}, after"]
    found = find_benchmark_items(_frame(spark, docs), _frame(spark, items, "item_id long, text string"), items_at_once=2)
    got = {r["doc_id"]: [m["item"] for m in r["benchmark_matches"]] for r in found.collect()}
    n = len(corpus)
    assert {k: v for k, v in got.items() if v} == {n: [0], n + 1: [1], n + 2: [1]} and len(got) == len(docs)


def test_blocks_of_benchmark_items_are_searched_one_after_another(spark, monkeypatch):
    rng = random.Random(10)
    items = [_text(rng, 12) for _ in range(6)]
    docs = [(None, " ".join(items)), (1, items[3]), (1, items[3]), (2, None)]
    alive, most = weakref.WeakSet(), []

    class Watched(decontaminate.ItemIndex):
        def __init__(self, *given):
            super().__init__(*given)
            gc.collect()
            alive.add(self)
            most.append(len(alive))

    monkeypatch.setattr(decontaminate, "ItemIndex", Watched)
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                 _frame(spark, items, "item_id long, text string"), items_at_once=1)
    got = sorted([m["item"] for m in r["benchmark_matches"]] for r in found.collect())
    assert got == [[], [0, 1, 2, 3, 4, 5], [3], [3]] and len(most) == 6 and max(most) <= 2


def test_benchmark_items_are_found_in_capitals_of_any_script(spark):
    items = ["à l'été où naît le café très éloigné près des forêts brûlées là-bas élevées",
             "größere Straßen führen über schöne Flüsse während müßige Gäste Äpfel schälen",
             "Каждый охотник желает знать где сидит фазан под старым дубом"]
    docs = [f"first {items[0].upper()} last", items[1].upper(), items[2].upper(), items[1]]
    found = find_benchmark_items(_frame(spark, docs), _frame(spark, [*items[:2], items[2].upper()], "item_id long, text string"))
    got = {r["doc_id"]: [(m["item"], m["similarity"], m["first_word"]) for m in r["benchmark_matches"]] for r in found.collect()}
    assert got == {0: [(0, 1.0, 1)], 1: [(1, 1.0, 0)], 2: [(2, 1.0, 0)], 3: [(1, 1.0, 0)]}


def test_quality_measures_match_plain_counts(corpus):
    texts = [*corpus, "a b c d e\n\na b c d e\n x\n x\n", "# $ %\n<tag>"]
    measured = [quality.measure(b) for b in blocks(pa.array(texts))]
    for i, t in enumerate(x or "" for x in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        at = {}
        for k in range(len(words) - 4):
            at.setdefault(tuple(words[k:k + 5]), []).append(k)
        covered = {j for v in at.values() if len(v) > 1 for k in v for j in range(k, k + 5)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(covered))
        assert tuple(int(measured[0][m][i]) for m in quality.MEASURES) == expected, i


def test_bad_hosts_take_their_documents_along(spark, corpus):
    good, junk = [t for t in corpus if t and len(t) > 100 and " " in t][:30], ["| # | # | # |" * 20] * 30
    rows = [(i, t, "good.example") for i, t in enumerate(good)] + [(100 + i, t, "bad.example") for i, t in enumerate(junk)]
    rows += [(500, good[0], "bad.example"), (501, good[1], None), (502, None, "good.example")]
    kept = {r["id"]: r["kept"] for r in quality.judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(kept) == len(rows) and not kept[500] and kept[501] and not kept[502]
    assert all(kept[i] for i in range(len(good))) and not any(kept[100 + i] for i in range(30))


def test_personal_data_patterns():
    # All made up for the test.
    text = "é a.b+c@x-y.example.com, @no x@y 1.2.3.4 1.2.3.256; 4111 1111 1111 1111, 4111111111111112; +1 (555) 010-9999, +12"
    found = [(k, text[s:e]) for k, s, e in personal.fixed_spans(text)]
    assert found == [("email", "a.b+c@x-y.example.com"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (555) 010-9999")]
    assert personal.fixed_spans("a" * 50_000 + "1" * 50_000) == []


def test_secrets_are_learned_from_votes(spark, corpus):
    rng = random.Random(3)
    # Made-up credentials between ordinary words, and harmless numbered words.
    texts = [f"{_text(rng, 9)} password={rng.getrandbits(72):018x} {_text(rng, 4)} room12345 {_text(rng, 5)}" for _ in range(60)]
    rows = {r["id"]: r for r in personal.find_personal_data(_frame(spark, [*texts, None, ""])).collect()}
    secret = personal.KINDS.index("secret")
    hits = [[t[s["start"]:s["end"]] for s in rows[i]["spans"] if s["kind"] == secret] for i, t in enumerate(texts)]
    assert all(h == [re.search("password=([0-9a-f]+)", t)[1]] for h, t in zip(hits, texts, strict=True))
    assert rows[60]["spans"] == rows[61]["spans"] == []


def test_common_numbers_keep_their_part_in_the_training_sample(spark, monkeypatch):
    rng = random.Random(4)
    # Made-up credentials, and numbers that all look the same to the classifier.
    texts = [f"password={rng.getrandbits(72):018x} {_text(rng, 1 + i % 7)} 20240229 {_text(rng, 5)}" for i in range(600)]
    fitted = []
    fit = personal.fit_classifier
    monkeypatch.setattr(personal, "SAMPLED_CANDIDATES", 300)
    monkeypatch.setattr(personal, "fit_classifier", lambda rows, *rest: fitted.append((rows, *rest)) or fit(rows, *rest))
    rows = personal.find_personal_data(_frame(spark, texts)).collect()
    features, _, counts = fitted[0]
    numbers = features[:, 2] == 1                           # nothing but digits
    assert len(np.unique(features[numbers], axis=0)) == 1 and 100 < counts[numbers].sum() < 200 and 200 < counts.sum() < 400
    assert all([(s["start"], s["end"]) for s in r["spans"]] == [(9, 27)] for r in rows)


def test_spans_are_counted_by_kind(spark, tmp_path):
    """The addresses and numbers are made up for the test."""
    texts = ["ann@mail.example bob@mail.example 10.0.0.1 +1 202 555 0100", "4111 1111 1111 1111", "10.0.0.1 10.0.0.2 10.0.0.3", None]
    _frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in queries.personal_data_spans(spark, str(tmp_path)).collect()}
    assert [[rows[i][f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] for i in range(4)] == [
        [2, 1, 0, 1], [0, 0, 1, 0], [0, 3, 0, 0], [0, 0, 0, 0]]


def test_repeated_lines_stay_once(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\nd\ny", "a\nb", None, "", "\n\n\n\n", "p\np\np\np\np", "a\nb\nc\nd"]
    docs = _frame(spark, texts).withColumn("n_lines", F.lit("mine"))
    got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(docs).collect()}
    assert got == {0: "a\nb\nc\nd", 1: "x\ny", 2: "a\nb", 3: None, 4: "", 5: "\n\n\n\n", 6: "p", 7: ""}


def test_preferences_share_their_prompt(spark):
    # Made-up chat turns.
    ask, good, bad = ("user", "Why?"), ("assistant", "Because."), ("assistant", "No.")
    pairs = spark.createDataFrame([(1, [ask, good], [ask, bad]), (2, [ask], None), (3, [ask, good], [ask, good]), (4, None, None)],
                                  "pair_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>")
    got = {r["id"]: r for r in preferences.format_preferences(pairs).collect()}
    first = got[1]
    assert first["prompt"] == "<|turn|>user\nWhy?<|end|>\n" and first["prompt_turns"] == 1
    spans = {s: [first[s][x["start"]:x["end"]] for x in first[f"{s}_spans"]] for s in ("chosen", "rejected")}
    assert spans == {"chosen": ["Because.<|end|>\n"], "rejected": ["No.<|end|>\n"]}
    assert got[2]["prompt"] == "" and got[2]["chosen"] and got[3]["chosen"] == got[3]["rejected"] == "" and got[4]["prompt_turns"] == 0


def test_tokens_go_to_the_section_that_holds_most_of_them(spark, corpus):
    assert token_counts.attribute(np.array([3, 7, 9]), np.array([1, 5, 9])).tolist() == [1, 1, 2]
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoder, _ = token_counts.rank_encoder(ranks)
    for r in token_counts.count_section_tokens(_frame(spark, corpus), ranks).collect():
        text = corpus[r["id"]] or ""
        assert r["n_tokens"] == len(encoder.encode_ordinary(text)) == sum(r["section_tokens"])
        assert len(r["section_tokens"]) == text.count("\n") + 1


def test_packing_is_an_exact_round_trip(spark, corpus):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["<|endoftext|> a <|ENDOFTEXT|>b.", "It's 12.5, ΑΣ. été! ÉTÉ?", "naïve… «oui»."]
    texts = [*corpus, *odd, " ".join(str(t) for t in corpus) * 3]
    tokenizer = WordEncoder(path)._tokenizer
    pieces = packing.pack_documents(_frame(spark, texts), path).collect()
    places = {}
    for i, t in enumerate(texts):
        own = sorted((p for p in pieces if p["id"] == i), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), np.uint32).tolist()
        assert ids == [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_ID], i
    for p in pieces:
        places.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for used in places.values():
        at = 0
        for offset, length in sorted(used):
            assert offset == at
            at += length
        assert at <= 2048


def test_languages_are_learned_and_told_apart(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    test = F.col("doc_id") % 4 == 0
    tagger = train_tagger(docs.where(~test))
    got = identify_language(docs.where(test & F.col("lang").isNotNull()), tagger)
    assert got.where("lang_pred = lang").count() >= 0.9 * got.count()
    odd = identify_language(_frame(spark, [None, "", "123 !"]), tagger).collect()
    assert {(r["lang_pred"], r["score"]) for r in odd} == {("und", 0.0)}
    assert train_tagger(docs.where("false")) is None


def test_training_reads_a_text_with_many_copies_once(spark, monkeypatch):
    rows = [("the one text with copies", "en")] * 3000 + [(f"texte {i} en copie unique", "fr") for i in range(3000)]
    read = []
    monkeypatch.setattr(ByteTagger, "train", lambda tagger, windows, labels: read.append(len(labels)))
    train_tagger(spark.createDataFrame(rows, "text string, lang string"), excerpts=200)
    assert 0 < read[0] < 300


def test_host_prior_of_hosts_with_two_documents(spark):
    """Hosts' own rates are drawn from a beta distribution of weight 2.5."""
    rng = random.Random(10)
    hosts = []
    for i in range(40_000):
        rate = rng.betavariate(0.75, 1.75)
        hosts.append((str(i), 2, "rule", (rng.random() < rate) + (rng.random() < rate)))
    prior = quality.rule_priors(spark.createDataFrame(hosts, "host string, n long, rule string, failed long")).first()
    assert abs(prior["mean"] - 0.3) < 0.01 and abs(prior["weight"] - 2.5) < 0.2


def test_long_white_space_keeps_its_tokens():
    encoder, _ = token_counts.rank_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rng = random.Random(11)
    for _ in range(500):
        text = "".join(rng.choice(["a", "b1", " ", "  ", "\n", "\n\n\n", "\t", "\x1c", "\u3000", "."]) for _ in range(30))
        assert token_counts.encode_text(encoder, text, 3).tolist() == encoder.encode_ordinary(text), repr(text)
    assert len(token_counts.encode_text(encoder, "a" + "\n" * 3_000_000 + "b")) > 1_000_000


def test_gradients_match_differences():
    tagger = ByteTagger.fresh(["a", "b", "c"], units=3)
    tagger.read, tagger.carry, tagger.out, tagger.bias = (w.astype(np.float64) for w in tagger.weights())
    rng = np.random.default_rng(0)
    windows, labels = rng.integers(1, 5, (4, 6)).astype(np.uint8), np.array([0, 1, 2, 1])
    _, slopes = tagger.gradients(windows, labels)
    for weights, slope in zip(tagger.weights(), slopes, strict=True):
        flat, at = weights.reshape(-1), int(np.abs(slope).argmax())
        middle, losses = flat[at], []
        for step in (1e-4, -1e-4):
            flat[at] = middle + step
            losses.append(tagger.gradients(windows, labels)[0])
        flat[at] = middle
        assert abs((losses[0] - losses[1]) / 2e-4 - slope.reshape(-1)[at]) < 1e-3 + 0.02 * abs(slope).max()


def test_kept_bytes_hash_like_plain_text(spark):
    row = suffixes.remove_repeated_strings(_frame(spark, ["short"])).select(F.sha2("kept", 256).alias("h")).first()
    assert row["h"] == hashlib.sha256(b"short").hexdigest()
