"""The corpus operators on small made-up texts, against plain Python versions
of what they compute."""

import datetime as dt
import hashlib
import os
import random
import re
import string
import textwrap
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from macroseries.llm import (
    additive_model, decontamination, language_mix, licences, near_duplicates, packing, perplexity, secrets, sharding, url_filter,
)

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "tu", "vi", "so", "ra") for b in ("", "na", "ri", "to", "le", "sen", "dal")]
QUERIES = [
    near_duplicates.near_duplicate_classes, language_mix.document_languages, sharding.document_shards, packing.packed_documents,
    perplexity.quality_verdicts, decontamination.contamination, licences.document_licences, additive_model.quality_scores, secrets.document_secrets,
]


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up rows: prose, near and exact copies, nulls, empty and odd texts,
    a passage of the benchmark and a made-up token."""
    rows = [prose(i) for i in range(30)]
    rows += [rows[0], rows[1].upper(), rows[2] + " one more end", rows[3].replace("ka", "KA"), " ".join(rows[4].split()[:60])]
    rows += [None, "", " \n\t ", "one", "É ß 漢字 \U0001f600 \x00 x", "ab " * 400, "\n".join(["same line here"] * 30), prose(99, 3000)]
    rows += [rows[5] + ". " + prose(500, 30) + " " + rows[6], 'token = "3fdf5a35c7b8d733c0b5c7d364eda8ac88d929d1" end', "short passage Here, now"]
    return rows


@pytest.fixture(scope="module")
def root(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, text, ["aa", "bb", None][i % 3], "made up", len(text or ""), "x") for i, text in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, size string").write.parquet(f"{path}/documents.parquet")
    items = [(1, prose(500, 30)), (2, "passage here now"), (3, None), (4, "..."), (10, prose(500, 30))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, int(i < 30), 0) for i in range(0, 40)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_every_row_gets_a_result_and_empty_tables_none(spark, root, texts, query, tmp_path):
    rows = query(spark, root).collect()
    assert {row.doc_id for row in rows} == set(range(len(texts)))
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert query(spark, str(tmp_path)).count() == 0


def test_near_duplicates_match_brute_force(spark, root, texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets, component = [*map(shingles, texts)], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    rows = near_duplicates.near_duplicate_classes(spark, root).orderBy("doc_id").collect()
    assert [(row.n_shingles, row.component_id) for row in rows] == [(len(s), c) for s, c in zip(sets, component)]


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 500)
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", 4)
    base = prose(1, 200).split()
    docs = [(i, " ".join([*base[:i], "changed", *base[i + 1 :]])) for i in range(0, 190, 5)]
    rows = near_duplicates.link(spark, spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {row.component_id for row in rows} == {0}


def test_a_large_family_of_near_copies_is_linked_in_little_memory():
    """Made-up near copies: in two families, each text has one word of its own."""
    texts = []
    for i in range(1000):
        words = prose(i % 2).split()
        words[i % 119] = f"own{i}"
        texts.append(" ".join(words))
    tokens = [near_duplicates.minima(near_duplicates.shingles(text)).tobytes() for text in texts]
    table = pa.table({"doc_id": range(1000), "text": texts, "tokens": tokens, "own": pa.array([0] * 1000, pa.int32())})
    tracemalloc.start()
    links = near_duplicates.confirmed_links(table)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(links) == 998 and {i for link in links for i in link} == set(range(1000))
    assert all(a % 2 == b % 2 for a, b in links)
    assert peak < 10e6


def test_copies_are_dropped_by_runs_of_five_words(spark):
    """Three of 120 words differ: 81 % of the runs of four words are shared, but
    only 77 % of those of five."""
    base = [f"w{i}" for i in range(120)]
    changed = [f"x{i}" if i in (10, 50, 90) else word for i, word in enumerate(base)]
    docs = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(changed))], "doc_id long, text string")
    kept = lambda stage: sorted(row.doc_id for row in stage.collect())
    assert kept(near_duplicates.keep_first(spark, docs, 4)) == [1]
    assert kept(near_duplicates.keep_first(spark, docs)) == kept(corpus_pipeline.keep_first_copies(spark, docs, "")) == [1, 2]


def test_contamination_matches_brute_force(spark, root, texts):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    items = {row.item_id: words(row.text) for row in spark.read.parquet(f"{root}/benchmark.parquet").collect()}
    for row in decontamination.contamination(spark, root).collect():
        own, hit, found = words(texts[row.doc_id]), set(), set()
        for item, item_words in items.items():
            size = min(10, len(item_words))
            for k in range(len(item_words) - size + 1 if size else 0):
                for at in range(len(own) - size + 1):
                    if own[at : at + size] == item_words[k : k + size]:
                        hit.update(range(at, at + size))
                        found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (len(own), len(hit), len(found), digest)


def test_short_quotes_with_capitals_beyond_a_to_z_are_found(spark):
    """Made-up items with such a capital in every run of five words."""
    accented = " ".join("Élan" if i % 3 == 0 else word for i, word in enumerate(prose(700, 30).split()))
    items = [(1, accented), (2, "ЖАР ПТИЦА ЛЕТИТ НАД ГОРОДОМ И ПОЁТ СВОЮ ДОЛГУЮ ПЕСНЮ"), (3, "ΟΔΟΣ ΦΩΣ")]
    quotes = [" ".join(accented.split()[8:18]), items[1][1], "see ΟΔΟΣ.ΦΩΣ.a", items[1][1].lower()]
    docs = [(i, f"{prose(i, 20)} {quote} {prose(i + 50, 20)}") for i, quote in enumerate(quotes)]
    found = decontamination.find_items(spark, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {row.doc_id: row.item_ids for row in found.collect()} == {0: [1], 1: [2], 2: [3], 3: []}


def test_packing_keeps_every_token_in_order(spark, root, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    tokenizer, rows = Tokenizer.from_file(path), packing.pack(spark.read.parquet(f"{root}/documents.parquet"), path).collect()
    for doc_id, text in enumerate(texts):
        pieces = sorted((row.start, row.token_ids) for row in rows if row.doc_id == doc_id)
        assert np.frombuffer(b"".join(ids for _, ids in pieces), "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for sequence in {row.sequence_id for row in rows}:
        at = 0
        for row in sorted((row for row in rows if row.sequence_id == sequence), key=lambda row: row.offset):
            assert row.offset == at
            at += row.length
        assert at <= row.context <= 2048 and (row.context == 2048 or at == row.context)


def test_shards_are_even_and_slots_gapless(spark, root, texts):
    rows = sharding.document_shards(spark, root).collect()
    for row in rows:
        data = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 1, zlib.crc32(data))
    for shard in {row.shard for row in rows}:
        assert sorted(row.slot for row in rows if row.shard == shard) == list(range(sum(row.shard == shard for row in rows)))


def test_shards_split_a_group_that_holds_most_rows(spark):
    docs = spark.createDataFrame([(i, "copy" if i % 2 else prose(i, 3)) for i in range(4000)], "doc_id long, text string")
    loads = [row["n"] for row in sharding.assign(spark, sharding.sizes(docs)).groupBy("shard").agg({"size": "sum"}).toDF("shard", "n").collect()]
    assert len(loads) == 8 and max(loads) - min(loads) < 0.01 * sum(loads)


def test_measures_count_words_lines_and_repeats():
    text = "a b c\na b c\n\n x#$ y\n"
    assert perplexity.measure(text) == (8, 10, 2, 1, 6)
    assert perplexity.measure(None) == (0, 0, 0, 0, 0)


def test_gram_costs_match_counts_without_the_occurrence(spark):
    texts = ["kana lori kana mite", "lori é\U0001f600 kanalo", None, "mite mite ka"]
    words = [word for text in texts for word in (text or "").split()]
    grams = [f"   {word} "[i : i + 4] for word in words for i in range(len(word) + 1)]

    def tables(grams):
        levels = [Counter(grams)]
        while len(levels) < 4:
            levels.append(Counter(gram[1:] for gram in levels[-1]))
        return levels[::-1]

    full = tables(grams)
    cuts = [perplexity.discounts(*[list(level.values()).count(k) for k in (1, 2, 3, 4)]) for level in full]

    def probability(gram, levels):
        """Interpolated from the shortest n-gram up, with the discounts of all counts."""
        p = 1 / len(full[0])
        for size, (level, cut) in enumerate(zip(levels, cuts), 1):
            ending = gram[-size:]
            counts = {other: n for other, n in level.items() if other[:-1] == ending[:-1]}
            less = {other: cut[min(n, 3) - 1] for other, n in counts.items()}
            if counts:
                p = (counts.get(ending, 0) - less.get(ending, 0) + sum(less.values()) * p) / sum(counts.values())
        return p

    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    found = {row.gram: row.cost for row in perplexity.gram_costs(spark, perplexity.count_grams(docs)).collect()}
    assert len(found) == len(set(grams))
    keys = perplexity.word_grams([word.encode() for word in words])[0].tolist()
    for at, (gram, key) in enumerate(zip(grams, keys, strict=True)):
        assert found[key] == pytest.approx(-np.log(probability(gram, tables(grams[:at] + grams[at + 1 :]))))


def test_large_models_are_joined_with_the_same_result(spark, root, monkeypatch):
    rows = lambda: {row.doc_id: row for row in perplexity.quality_verdicts(spark, root).collect()}
    few = rows()
    monkeypatch.setattr(perplexity, "BROADCAST_GRAMS", 0)
    many = rows()
    assert few.keys() == many.keys()
    for doc_id, row in few.items():
        assert many[doc_id].log_perplexity == pytest.approx(row.log_perplexity, abs=1e-5) and many[doc_id].kept == row.kept


def test_noise_is_outside_its_language_band(spark):
    rng = random.Random(5)
    noise = " ".join("".join(rng.choice("qxzwjk#%") for _ in range(6)) for _ in range(120))
    docs = spark.createDataFrame([(i, prose(i, 300), "aa") for i in range(60)] + [(99, noise, "aa")], "doc_id long, text string, lang string")
    assert {row.doc_id for row in perplexity.keep_good(spark, docs).collect()} == set(range(60))


def test_shuffled_text_and_copied_noise_are_rejected(spark):
    """A made-up language in which each word has eight usual successors."""
    rng = random.Random(11)
    words = sorted({"".join(rng.choice("aeioklmnrst") for _ in range(rng.randint(2, 4))) for _ in range(80)})
    after = {word: rng.sample(words, 8) for word in words}

    def text(size):
        found = [rng.choice(words)]
        while len(found) < size:
            found.append(rng.choice(after[found[-1]]))
        return found

    clean = [text(300) for _ in range(80)]
    shuffled = [rng.sample(found, len(found)) for found in clean[:5]]
    noise = ["".join(rng.choice("qxzwjk") for _ in range(5)) for _ in range(200)]
    rows = [(i, " ".join(found), "aa") for i, found in enumerate([*clean, *[clean[7]] * 150, *shuffled, *[noise] * 20])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {row.doc_id for row in perplexity.keep_good(spark, docs).collect()} == set(range(230))


def test_words_alike_build_their_form_once(monkeypatch):
    built = []
    monkeypatch.setattr(perplexity, "crc32", lambda form: built.append(form) or len(built))
    forms = perplexity.WordForms()
    assert len(set(forms.grams([b"word%dly" % i for i in range(1000)]) & 0xFFFF)) == 1 and len(built) == 1


def test_order_model_counts_pairs_of_word_forms(spark):
    forms = perplexity.WordForms()
    assert forms[b"walking"] == forms[b"talking"] != forms[b"Talking"] != forms[b"talking."]
    assert forms[b"the"] != forms[b"tho"] and forms[b"12"] == forms[b"57"] and forms[b"|"] != forms[b"#"]
    docs = spark.createDataFrame([("the man the man",), ("man",), (None,), ("",)], "text string")
    the, man = forms[b"the"], forms[b"man"]
    pair = lambda first, second: first << perplexity.BITS | second
    found = {row.gram: row.n for row in perplexity.count_word_grams(docs).collect()}
    assert found == {pair(0, the): 1, pair(the, man): 2, pair(man, the): 1, pair(0, man): 1}


def test_held_out_language_quality_and_mixture(spark, data_dir):
    sample = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    found = language_mix.document_languages(spark, sample).where("held_out").join(docs.where("lang is not null"), "doc_id").select("lang", "lang_pred").collect()
    assert sum(row.lang == row.lang_pred for row in found) >= 0.97 * len(found)
    labels = spark.read.parquet(f"{sample}/labels.parquet")
    scored = additive_model.quality_scores(spark, sample).where("held_out").join(labels, "doc_id").select("quality", "predicted").collect()
    assert sum(row.quality == row.predicted for row in scored) >= 0.95 * len(scored)
    counts = np.zeros((language_mix.SLOTS, 2))
    for k, text in enumerate(("kana lori mite " * 50, "zuxo qebu wyji " * 50)):
        counts[:, k] = np.bincount(language_mix.trigram_slots(text), minlength=language_mix.SLOTS)
    mixed = language_mix.Mixture(["aa", "bb"], counts).infer("kana lori mite " * 30 + "zuxo qebu wyji " * 10)
    assert [lang for lang, _ in mixed] == ["aa", "bb"] and mixed[0][1] == pytest.approx(0.75, abs=0.03)


# All credentials below are made up for the test.
SECRETS = [
    ('é😀 token = "abc123"; Password:x1', "assign:3:18"),
    ("token:token:abcdefgh", ""),
    ("key AKIA" + "Z9" * 8 + " done", "access:4:24"),
    ("sum 0123456789abcdef01234567", "hex:4:28,entropy:4:28"),
    ("id kQ7vX2mZp9LtR4wYc8NbH3sJ ok", "entropy:3:27"),
    ("123e4567-e89b-12d3-a456-426614174000 and internationalisation-everywhere", ""),
]


def test_secret_spans_and_masks(spark):
    df = spark.createDataFrame([(text,) for text, _ in SECRETS] + [(None,)], "text string")
    rows = df.select(secrets.describe(secrets.secret_spans(df.text)), secrets.masked(df.text)).collect()
    assert [row[0] for row in rows] == [spans for _, spans in SECRETS] + [""]
    assert rows[0][1] == 'é😀 [secret]"; Password:x1' and rows[1][1] == SECRETS[1][0] and rows[-1][1] is None


def test_random_strings_of_few_kinds_of_characters_are_found(spark):
    """Made-up keys of letters only, of one case with digits and in base32."""
    rng, small, capitals = random.Random(8), string.ascii_lowercase, string.ascii_uppercase
    keys = [(kind, "".join(rng.choice(kind) for _ in range(24))) for kind in (small, capitals, small + capitals, small + string.digits, capitals + "234567") for _ in range(100)]
    names = ["internationalisation-everywhere", "getConnectionPoolStatistics", "articles/2023/summer-holidays", "Rechtsschutzversicherung", "MAXIMUM_NUMBER_OF_CONNECTIONS", string.ascii_letters]
    df = spark.createDataFrame(keys + [("names", name) for name in names], "kind string, s string")
    found = Counter(row.kind for row in df.select("kind", F.size(secrets.random_strings(df.s)).alias("n")).collect() if row.n)
    assert all(found[kind] >= 90 for kind, _ in keys) and not found["names"]


def test_entropy_of_a_window_matches_its_definition(spark):
    rng = random.Random(3)
    strings = ["".join(rng.choice("abcdefghijKLMNOP0123456789"[: rng.randint(4, 26)]) for _ in range(rng.randint(20, 60))) for _ in range(60)]
    entropy = lambda part: -sum(part.count(c) / 20 * np.log2(part.count(c) / 20) for c in set(part))
    df = spark.createDataFrame([(s,) for s in strings], "s string")
    for text, found in df.select("s", secrets.random_part(df.s)).collect():
        shapes = {"[0-9a-fA-F]+": 2.9, "[a-z]+|[A-Z]+": 3.2, "[a-zA-Z]+": 3.55, "[a-z2-7]+|[A-Z2-7]+": 3.3, "[a-z0-9]+|[A-Z0-9]+": 3.4, ".+": 3.7}
        limit = next(least for shape, least in shapes.items() if re.fullmatch(shape, text))
        hot = [i for i in range(len(text) - 19) if entropy(text[i : i + 20]) >= limit + 1e-9]
        assert (found and tuple(found)) == ((hot[0], hot[-1] + 20) if hot else None)


def test_licences_match_whole_texts_and_lines(spark):
    docs = [(1, "Copyright (c) 2020 Somebody\n\n" + licences.MIT_TEXT.replace(" ", "  ").lower()), (2, "text\nRELEASED under the MIT licence\nmore"), (3, "the MIT License is short"), (4, None)]
    rows = licences.find_licences(spark.createDataFrame(docs, "doc_id long, text string"), licences.known_digests(spark, licences.KNOWN)).orderBy("doc_id").collect()
    assert [(row.licences, row.whole_text) for row in rows] == [("MIT", True), ("MIT", False), ("", False), ("", False)]


def test_full_licence_texts_are_known_however_their_lines_break(spark):
    docs = []
    for licence, text in licences.known_texts():
        owner = lambda part: re.search(r"copyright.*(\(c\)|©|yyyy|<year>)|all rights reserved", part, re.I)
        parts = [part if owner(part) else textwrap.fill(" ".join(part.split()), 47, break_on_hyphens=False, break_long_words=False) for part in re.split(r"\n\s*\n", text)]
        docs += [(len(docs), licence, text), (len(docs) + 1, licence, "\n\n".join(parts))]
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0"} <= {licence for _, licence, _ in docs}
    df = spark.createDataFrame(docs, "doc_id long, licence string, text string")
    found = {row.doc_id: (row.licences, row.whole_text) for row in licences.find_licences(df, licences.known_digests(spark, licences.known_texts())).collect()}
    assert [(doc_id, licence, found[doc_id]) for doc_id, licence, _ in docs if found[doc_id] != (licence, True)] == []


def test_urls_are_judged_by_the_list_of_their_day(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = [("bad.example", "spam", "add", day(5)), ("bad.example", "spam", "remove", day(10)), ("bad.example", "spam", "add", day(20)), ("ok.example/ads", "ads", "add", day(1))]
    captures = [(1, "https://www.bad.example/x", day(4)), (2, "http://BAD.example:80/", day(5)), (3, "http://bad.example", day(10)), (4, "http://bad.example?q", day(25)),
                (5, "https://ok.example/ads/1?x=/y", day(2)), (6, "https://ok.example/adsense", day(2)), (7, "notbad.example", day(6)), (8, None, day(6)), (9, "http://bad.example", None)]
    rows = url_filter.judge_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), spark.createDataFrame(entries, "pattern string, category string, action string, listed_at timestamp"))
    assert {row.page_id for row in rows.collect() if row.blocked} == {2, 4, 5} and rows.count() == 9


def test_a_removal_ends_only_its_own_category(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = [("bad.example", "spam", "add", day(1)), ("bad.example", "malware", "add", day(5)), ("BAD.example", "malware", "remove", day(10))]
    captures = [(n, "http://bad.example/", day(n)) for n in (3, 7, 12)]
    rows = url_filter.judge_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), spark.createDataFrame(entries, "pattern string, category string, action string, listed_at timestamp"))
    assert [(row.page_id, row.blocked, row.since) for row in rows.orderBy("page_id").collect()] == [(3, True, day(1)), (7, True, day(1)), (12, True, day(1))]


def test_pipeline_stages_take_effect(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = {row.doc_id for row in docs.collect()}, stage(spark, docs, root)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "size"]
        left = {row.doc_id for row in docs.collect()}
        assert left <= before and {7, 8, 9} <= left, name
    assert not left & {30, 31, 35, 36, 40, 43}


def test_remembered_words_give_the_tokenizers_ids(monkeypatch):
    """Made-up strings of letters, marks and odd characters, also while words are forgotten."""
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY), encoding="utf-8") as file:
        vocabulary = file.read()
    monkeypatch.setattr(packing, "KNOWN_WORDS", 300)
    known, whole, rng = packing.WordTokenizer(vocabulary), Tokenizer.from_str(vocabulary), random.Random(3)
    signs = list("abcdeé ñß.,  !?*'~_-19\n\t") + ["'s", "The", "İ", "Σ", "é", "̇", "漢", " ", "…", "½", "\U0001f600", ". ", ", ", "de*** ", "\x00"]
    for _ in range(60):
        texts = ["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(50)] + [prose(rng.random(), 30)]
        for text, ids in zip(texts, known.encode(texts)):
            assert ids.tolist() == [*whole.encode(text, add_special_tokens=False).ids, packing.END], text


def test_packing_refuses_a_vocabulary_that_knows_capitals():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError):
            packing.WordTokenizer(file.read())
