"""Each corpus operator against brute force, an exact round trip or held-out accuracy.

The rows are made up for the tests, odd ones included.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from cablecube.llm import decontaminate, exact_dedup, language, mixing, near_dedup, private_data, repeated_passages, sharding, token_files, url_rules
from cablecube.llm.components import connected_components
from cablecube.llm.shingles import shingle_set
from tests.compare import assert_same_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a long text, shared passages and texts without words."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) for _ in range(400)]
    say = lambda n: " ".join(draw.choices(words, k=n))
    base, shared = [say(draw.randint(5, 120)) for _ in range(40)], say(30)
    near = [" ".join(w if i != 7 else f"new{k}" for i, w in enumerate(base[0].split() + base[1].split() + base[2].split())) for k in range(12)]
    others = [None, "", " \t\n", "one", "one", "a b a b " * 30, f"{say(9)} {shared}\n{say(8)}", f"{shared}\t{say(20)}", say(5000)]
    return base + base[:10] + near + others + [f"X  {base[3]}", f"x {base[3]}"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """``kept`` is an extra column whose name the operators use themselves."""
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def rows_by_id(df):
    return {r.doc_id: r for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_statements_in_sql(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    assert_same_rows(exact_dedup.exact_duplicates(spark, path), path, exact_dedup.EXACT_DUPLICATES_SQL)
    assert_same_rows(url_rules.page_verdicts(spark, path), path, url_rules.PAGE_VERDICTS_SQL)


def test_url_edges(spark):
    urls = [None, "", "example.com/en/", "http://", "x://WWW.Example.COM/en/a?b", "x://example.com", "x://a.example.com/en/#x", "x://badexample.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_pages(pages, url_rules.rules_table(spark, url_rules.CORPUS_RULES)).collect()}
    none = ("", "", None, "allow")
    assert [found[i] for i in range(4)] == [none] * 4
    assert found[4] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert found[5] == ("example.com", "", None, "allow")
    assert found[6][2:] == ("example.com/en/", "block") and found[7][2:] == ("com/", "allow")


def test_near_duplicates_equal_brute_force(documents, texts):
    found = rows_by_id(near_dedup.near_duplicate_groups(documents, width=4))
    sets = [set(shingle_set(t, 4).tolist()) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert {i: r.component_id for i, r in found.items()} == dict(enumerate(group))
    assert all(r.n_shingles == len(sets[i]) and r.kept == (group[i] == i) for i, r in found.items())


def test_crowded_documents_lose_no_link(spark):
    """One form filled in with different words: all alike, some more than the asked share."""
    draw = random.Random(8)
    form = [f"f{i}" for i in range(100)]
    fill = lambda words, n: [f"w{draw.random()}" if i in places else w for places in [set(draw.sample(range(len(words)), n))] for i, w in enumerate(words)]
    rows = [form, *(fill(form, draw.randint(1, 8)) for _ in range(150))]
    rows += [fill(row, 1) for row in rows[:50]]
    sets = [set(shingle_set(" ".join(row), 4).tolist()) for row in rows]
    documents = spark.createDataFrame([(i, " ".join(row)) for i, row in enumerate(rows)], "doc_id long, text string")
    group = lambda i: 1000 if i % 3 == 0 else i  # some are joined already
    crowded = spark.createDataFrame([(i, group(i)) for i in range(len(rows))], "doc_id long, group long")
    pairs = {(r.a, r.b) for r in near_dedup._crowded_candidates(documents, crowded, 4, 80).collect()}
    links = {
        (i, j) for j in range(len(rows)) for i in range(j)
        if group(i) != group(j) and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    }
    assert links and links <= pairs
    assert all(group(a) != group(b) for a, b in pairs)


def test_pairs_in_a_crowd_are_found(spark):
    draw = random.Random(9)
    form = [f"f{i}" for i in range(120)]
    rows = []
    for i in range(1000):
        one = [f"w{draw.random()}" if draw.random() < 0.06 else w for w in form]
        rows += [(2 * i, " ".join(one)), (2 * i + 1, " ".join([*one[:-2], f"x{i}", f"y{i}"]))]
    found = rows_by_id(near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), width=4))
    assert all(found[2 * i].component_id == found[2 * i + 1].component_id for i in range(1000))


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 200)] + [(500, 400), (400, 400)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {**{i: 0 for i in range(1, 201)}, 500: 400}


def test_mix_meets_targets(spark):
    rows = [(i, " ".join(["w"] * (50 + i % 90)), None if i % 10 == 0 else ("big" if i % 3 else "tiny" if i % 100 == 3 else "mid")) for i in range(1500)]
    documents = spark.createDataFrame(rows + [(9000, None, "big"), (9001, " ", "empty")], "doc_id long, text string, source string")
    sizes = mixing.document_sizes(documents)
    targets = mixing.source_targets(sizes)
    by_no = {r.source_no: r for r in targets.collect()}
    total = sum(r.source_size for r in by_no.values())
    assert sum(r.target for r in by_no.values()) == pytest.approx(total)
    assert all(r.target <= 3 * r.source_size + 1e-6 for r in by_no.values())
    drawn = mixing.draw_mix(sizes, targets)
    taken = {r.source_no: r.n for r in drawn.groupBy("source_no").agg({"n_words": "sum"}).toDF("source_no", "n").collect()}
    assert all(abs(taken.get(no, 0) - r.target) <= 64 for no, r in by_no.items())
    limits = {r.doc_id: 3 * r.size for r in sizes.collect()}
    assert all(r.n <= limits[r.doc_id] for r in drawn.groupBy("doc_id").agg({"n_words": "sum"}).toDF("doc_id", "n").collect())
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(taken.values())


def test_mix_report_adds_up(spark, data_dir):
    rows = mixing.mix_report(spark, os.path.join(data_dir, "odd")).collect()
    assert all(sum(s.n_words for s in r.shards or []) == r.taken <= 3 * r.size for r in rows)
    assert len({s.shard for r in rows for s in r.shards or []}) == mixing.SHARDS


def test_left_out_words_leave_a_line_break(spark):
    # One source is far above its target, so its documents are taken in part.
    rows = [(i, " ".join(f"{i}.{k}" for k in range(700)), "a" if i < 2 else "c") for i in range(40)]
    found = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    cut = 0
    for r in found:
        for line in r.text.split("\n"):
            at = [int(w.split(".")[1]) for w in line.split()]
            assert at == list(range(at[0], at[0] + len(at)))
        cut += "\n" in r.text
    assert cut


def test_personal_data_positions(spark):
    # Made-up addresses and numbers.
    texts = ["é a.b@c.de, 10.0.0.1 10.0.0.999 +1 (555) 010-9999", "4111 1111 1111 1111 and 4111 1111 1111 1112", "a@b@c.d_e@f.g", None, "", "1" * 30_000 + "@x.y"]
    found = rows_by_id(private_data.find_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, spans in enumerate(["email:2:10,ip:12:20,phone:32:49", "card:0:19", "email:2:7", "", "", "email:0:30004"]):
        if i == 2:
            spans = "email:" + ":".join(map(str, re.search(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", texts[2]).span()))
            assert found[i].spans.startswith(spans)
            continue
        assert found[i].base_sha256 == hashlib.sha256(spans.encode()).hexdigest(), (i, found[i].spans)


def test_spelt_out_addresses_are_proposed(spark):
    # Made-up addresses.
    texts = ["jane.roe [at] host.org", "jane.roe[at]host.org", "jane.roe (at) host.org", "jane.roe(at)host.org"]
    found = spark.createDataFrame([(f"see {t}, or not",) for t in texts], "text string").withColumn("found", F.regexp_extract("text", private_data.GENERATORS["email"], 0))
    assert [r.found for r in found.collect()] == texts


@pytest.mark.parametrize("with_strict", [False, True])
def test_loose_contact_data_is_added(spark, with_strict):
    # Made-up addresses and numbers; the last texts hold no contact data.
    found = ["jane.roe [at] host.org", "jane.roe[at]host.org", "jane.roe (at) host.org", "jane.roe(at)host.org", "jane.roe @ host.org", "jroe(at)mail[dot]host[dot]org", "(555) 010-9999", "555-010-9999"]
    others = ["lunch @ noon", "look (at) this", "2019 2020 2021 2022", "2024-01-05 2024-02-06", "12.50 13.75 14.20"]
    strict = [f"so a{i}.b@c{i}.de or +1 (555) 010-{1000 + i} and 10.0.{i}.{i + 100} it is" for i in range(200)] if with_strict else []
    texts = [f"see {x}, or not" for x in found + others] + strict
    rows = rows_by_id(private_data.find_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    expected = [f"{'phone' if x[-1] == '9' else 'email'}:4:{4 + len(x)}" for x in found] + [""] * len(others)
    assert [rows[i].spans for i in range(len(expected))] == expected


def test_languages(spark, data_dir):
    result = language.document_languages(spark, os.path.join(data_dir, "sf0.01"))
    labels = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "lang")
    held = result.where("held_out").join(labels, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in held) / len(held) > 0.95
    odd = spark.createDataFrame([(0, None), (1, "12 !"), (2, "the and of")], "doc_id long, text string")
    found = rows_by_id(language.identify_languages(odd, {"en": "the and of to", "de": "der die das und"}))
    assert [found[i].lang_pred for i in range(3)] == ["und", "und", "en"]


def test_long_texts_keep_their_language(spark, data_dir):
    documents = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    samples = language.language_samples(documents)
    classify = language._classify(samples)
    for lang in samples:
        text = " ".join(r.text for r in documents.where((F.col("lang") == lang) & (F.col("n_chars") > 1000)).select("text").collect())
        text *= -(-3_000_000 // len(text))
        for n in (100_000, 1_000_000, 3_000_000):
            found, margin = classify(text[:n])
            assert found == lang and margin > 10 * language.MIN_MARGIN


def test_linked_documents_share_shards(spark):
    # Families of invented documents share a line each; every tenth document also has one line common to all.
    line = lambda *key: " ".join(f"w{zlib.crc32(repr((*key, i)).encode()) % 997}" for i in range(12))
    texts = ["\n".join([line("own", i), line("family", i % 600), *([line("all")] if i % 10 == 0 else [])]) for i in range(4800)]
    rows = sharding.document_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    held: dict = {}
    sizes: dict = {}
    for r in rows:
        held.setdefault(r.doc_id % 600, []).append(r.shard)
        sizes[r.shard] = sizes.get(r.shard, 0) + 1
    assert set(sizes.values()) == {200}
    # Dealt at random, a family of 8 would have about 7 of them outside its commonest shard.
    outside = sum(len(s) - max(map(s.count, s)) for s in held.values())
    assert outside < 600


def test_any_line_links_documents(spark):
    # Invented documents of 20 lines of their own; families of 8 share one more.
    line = lambda *key: " ".join(f"w{zlib.crc32(repr((*key, i)).encode()) % 997}" for i in range(12))
    texts = ["\n".join([*(line("own", i, j) for j in range(20)), line("family", i % 300)]) for i in range(2400)]
    held: dict = {}
    for r in sharding.document_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect():
        held.setdefault(r.doc_id % 300, []).append(r.shard)
    # Families are cut only where shards meet.
    assert sum(len(set(s)) > 1 for s in held.values()) < 24


def test_short_lines_link_documents(spark):
    # Invented documents: a long line of their own, and one of two words that a family of 8 shares.
    line = lambda *key: " ".join(f"w{zlib.crc32(repr((*key, i)).encode()) % 997}" for i in range(12))
    texts = [f"{line('own', i)}\n\nfamily {i % 300}\n \r" for i in range(2400)]
    held: dict = {}
    for r in sharding.document_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect():
        held.setdefault(r.doc_id % 300, []).append(r.shard)
    # Families are cut only where shards meet.
    assert sum(len(set(s)) > 1 for s in held.values()) < 24


def test_leaks(spark, documents):
    # Invented benchmark items; one is quoted with a word changed, one only in part.
    items = ["Which river runs past the old mill near Torvald? The Senna runs past the mill.", "How many lamps light the long pier at dusk? Forty lamps light the pier."]
    quotes = [f"so {items[0].lower().replace('old', 'grey')} and on", "How many lamps light the town", items[1], None]
    docs = spark.createDataFrame(list(enumerate(quotes, 1000)), "doc_id long, text string").unionByName(documents.select("doc_id", "text"))
    benchmark = spark.createDataFrame([(0, items[0]), (1, items[1]), (2, None), (3, "")], "item_id long, text string")
    found = decontaminate.mark_leaks(docs, decontaminate.index_benchmark(benchmark, docs)).collect()
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found if r.leaks} == {1000: [0], 1002: [1]}


@pytest.mark.parametrize("most_words", [decontaminate.MOST_WORDS, 3000])
def test_items_of_any_length_and_number(spark, most_words):
    # Invented items; documents quote them whole, and one leaves out a tenth of the words.
    draw = random.Random(12)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 6))) for _ in range(3000)]
    say = lambda n: " ".join(draw.choices(words, k=n)) + "."
    items = {i: say(n) for i, n in enumerate([5, 30, 48, 90, 97, 150, 400, 800, 1500, 3000])}
    texts = {i: f"{say(draw.randint(0, 700))} {item} {say(100)}" for i, item in items.items()}
    texts[50] = " ".join(w for k, w in enumerate(items[9].split()) if k % 10)
    texts |= {i: say(2000) for i in range(100, 130)}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = decontaminate.mark_leaks(documents, decontaminate.index_benchmark(benchmark, documents, most_words)).collect()
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found if r.leaks} == {**{i: [i] for i in items}, 50: [9]}


def test_repeated_passages_equal_brute_force(documents, texts):
    found, seen = rows_by_id(repeated_passages.remove_repeated_passages(documents)), set()
    for i, text in enumerate(texts):
        words = (text or "").split()
        keep = [True] * len(words)
        for a in range(len(words) - 19):
            window = tuple(words[a : a + 20])
            if window in seen:
                keep[a : a + 20] = [False] * 20
            seen.add(window)
        kept = " ".join(w for w, k in zip(words, keep) if k)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_text) == (len(words), keep.count(False), kept)


def test_shards_are_even_and_hold_groups(documents, texts):
    rows = sharding.document_shards(documents, shards=4).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert (r.size, r.text_crc32) == (len((texts[r.doc_id] or "").encode()) + 8, zlib.crc32((texts[r.doc_id] or "").encode()))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    groups = {}
    for r in rows:
        groups.setdefault(texts[r.doc_id] or "", set()).add(r.shard)
    assert sum(len(s) > 1 for s in groups.values()) <= 4


def test_large_groups_of_equal_texts_are_gathered(spark):
    # A third of all rows, a group that just fits a shard, pairs and single texts.
    texts = ["third"] * 4000 + ["fits"] * 480 + [f"pair {i // 2}" for i in range(4000)] + [f"single {i}" for i in range(3520)]
    rows = sharding.document_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    held, slots = {}, {}
    for r in rows:
        held.setdefault(texts[r.doc_id], set()).add(r.shard)
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(500)) for s in slots.values()) and len(slots) == 24
    assert len(held["third"]) == 8 and len(held["fits"]) == 1


def test_small_groups_are_cut_only_where_shards_meet(spark):
    # More pairs than the shards' draws could even out, and one large group.
    texts = [f"pair {i // 2}" for i in range(8000)] + ["large"] * 4000
    held = {}
    for r in sharding.document_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        held.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert sum(len(s) > 1 for text, s in held.items() if text != "large") < 24


@pytest.mark.parametrize("bits", [5, 8, 11, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000).astype(np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1000 * bits // 8)
    assert (token_files.unpack(packed, bits, 0, 1000) == ids).all() and (token_files.unpack(packed, bits, 333, 700) == ids[333:700]).all()


def test_words_met_before_change_no_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        model = f.read()
    words, whole = token_files.WordIds(model), tokenizers.Tokenizer.from_str(model)
    draw = random.Random(6)
    stems = ["PARTİSİ", "don't", "a1", "x²", "é", "e\u0301", "ß", "ſ", "K", "…", "日本", "<|x", "it's", "ʼn", "½"]
    texts = ["PARTİSİ kurdu", "PARTİSİ, dedi", "PARTİSİ kurdu PARTİSİ, dedi"]
    texts += [" ".join(draw.choice(["", "(", "'"]) + draw.choice(stems) + "".join(draw.choices(",.'%!|>", k=draw.randint(0, 3))) for _ in range(5)) for _ in range(800)]
    for text in texts:
        assert np.frombuffer(words.encode(text), np.uint32).tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_token_files_hold_every_text(spark, documents, texts, tmp_path):
    odd = ["Don't STOP, it's 3.14... é\u00a0ß ﬁ", "<|endoftext|> <|ENDOFTEXT|>", "İstanbul A\u030a 你好 ,. ,", "\x1cx\x85y"]
    docs = documents.select("doc_id", "text").unionByName(spark.createDataFrame(list(enumerate(odd, 2000)), "doc_id long, text string"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, path, str(tmp_path / "files"), block_ids=500)
    found, start = rows_by_id(token_files.read_token_index(spark, str(tmp_path / "files"))), 0
    tokenizer = tokenizers.Tokenizer.from_file(path)
    for i, text in sorted([*enumerate(texts), *enumerate(odd, 2000)]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids)), text
        start += len(ids)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    pages = spark.createDataFrame([], "page_id long, url string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [
        exact_dedup.duplicate_groups(empty),
        near_dedup.near_duplicate_groups(empty),
        mixing.mixed_documents(empty),
        private_data.find_private_data(empty),
        language.identify_languages(empty, language.language_samples(empty)),
        decontaminate.mark_leaks(empty, decontaminate.index_benchmark(benchmark, empty)),
        repeated_passages.remove_repeated_passages(empty),
        sharding.document_shards(empty),
        url_rules.judge_pages(pages, url_rules.rules_table(spark, url_rules.CORPUS_RULES)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_rounds_of_confirmation_share_the_full_sets(spark, monkeypatch):
    calls, full_sets = [], near_dedup._full_sets
    monkeypatch.setattr(near_dedup, "_full_sets", lambda *a: calls.append(a) or full_sets(*a))
    texts = [" ".join(f"w{i * 100 + j}" for j in range(60)) for i in range(30)]
    rows = [(2 * i + c, text + " end" * c) for i, text in enumerate(texts) for c in range(2)]
    found = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {d: d - d % 2 for d, _ in rows}
    assert len(calls) == 1
