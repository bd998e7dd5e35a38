"""Corpus operators against brute force, on small rows with odd cases. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeshore.llm import (
    decontamination,
    line_dedup,
    mixing,
    quality_rules,
    repeated_spans,
    sharding,
    simhash,
    url_filter,
)
from lakeshore.llm.bwt import repeated_starts
from lakeshore.llm.columns import word_count
from lakeshore.llm.components import connected_components
from lakeshore.llm.quality_classifier import train_quality
from lakeshore.llm.subwords import Features, train
from lakeshore.llm.toxicity import train_toxicity

DOC = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    known = "the of and to a in that is was it for on with as be by at are this".split()
    return " ".join(pick.choice(known) if pick.random() < 0.4 else "".join(
        pick.choice("abcdefghilmnoprstu") for _ in range(pick.randint(3, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Copies, near copies, repeated rows, NULLs in every column, empty and long texts, and clashing column names."""
    long = _prose(1, 30_000)
    rows = [(i, _prose(i % 20, 120) + (" end" if i % 3 else ""), "en", f"s{i % 4}", 5) for i in range(60)]
    rows += [(60, None, None, None, None), (61, "", "en", "s0", 0), (None, _prose(3, 120), None, None, None),
             (None, None, None, None, None), (5, _prose(5, 120) + " end", "en", "s1", 5), (62, long, "en", "s0", 1),
             (63, " \n\t ", "en", None, 3), (64, "ça va", "fr", "", 5), (65, "x " * 600, "en", "s2", 1200)]
    docs = spark.createDataFrame(rows, DOC)
    return docs.withColumns({name: F.lit(-1) for name in ("shard", "size", "row", "kept", "host", "hash", "cell")})


def test_repeated_starts_equal_brute_force():
    for seed in range(100):
        pick = random.Random(seed)
        length = pick.choice([3, 5, 9])
        strings = sorted({bytes(pick.choice(b"ab\x00c") for _ in range(pick.randint(length, 40))) for _ in range(6)})
        copies = np.array([pick.choice([1, 1, 2]) for _ in strings])
        count = Counter()
        for string, n in zip(strings, copies, strict=True):
            for i in range(len(string) - length + 1):
                count[string[i : i + length]] += n
        expected = [[i for i in range(len(s) - length + 1) if count[s[i : i + length]] > 1] for s in strings]
        assert [list(found) for found in repeated_starts(strings, copies, length)] == expected


def bytes_not_repeated(texts: list[str], length: int) -> dict[str, np.ndarray]:
    """For each text, whether each of its bytes lies outside all ``length``-byte strings that occur twice."""
    count = Counter()
    for text in texts:
        data = text.encode()
        count.update(data[i : i + length] for i in range(len(data) - length + 1))
    stays = {}
    for text in set(texts):
        data = text.encode()
        gone = np.zeros(len(data) + 1, int)
        for i in range(len(data) - length + 1):
            if count[data[i : i + length]] > 1:
                gone[i] += 1
                gone[i + length] -= 1
        stays[text] = np.cumsum(gone)[:-1] == 0
    return stays


def assert_only_repeats_are_removed(found: list, texts: list[str], length: int) -> None:
    stays = bytes_not_repeated(texts, length)
    assert sorted(row["text"] for row in found) == sorted(stays)
    for row in found:
        kept = stays[row["text"]]
        assert bytes(row["kept"]) == np.frombuffer(row["text"].encode(), np.uint8)[kept].tobytes()
        assert sum(s["end"] - s["start"] for s in row["spans"]) == np.count_nonzero(~kept)


def test_repeated_spans_equal_brute_force(spark, odd_docs):
    texts = [row["text"] or "" for row in odd_docs.select("text").collect()]
    assert_only_repeats_are_removed(repeated_spans.without_repeated_spans(odd_docs, "text", 200).collect(), texts, 200)


def test_rows_of_equal_bytes_are_found_whole(spark):
    # Texts made up for the test: periods of one, three and 150 bytes, broken ones, and one text of a megabyte.
    rng = np.random.default_rng(5)
    part = "".join(rng.choice(list("abcdefgh"), 150))
    texts = ["a" * 300, "x" + "a" * 350 + "b", "abc" * 100, "abc" * 60 + "d" + "abc" * 60, part * 3 + "z", part * 2, "q" * 201]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    assert_only_repeats_are_removed(repeated_spans.without_repeated_spans(docs, "text", 200).collect(), texts, 200)
    long = spark.createDataFrame([("begin " + "-" * 1_000_000 + " end",)], "text string")
    row = repeated_spans.without_repeated_spans(long, "text", 200).first()
    assert bytes(row["kept"]) == b"begin  end" and len(row["spans"]) == 1


def test_shards_are_even_and_stable(spark, odd_docs):
    placed = sharding.assign_shards(odd_docs, 7, ["doc_id", "text"]).collect()
    slots = defaultdict(list)
    for row in placed:
        slots[row["shard"]].append(row["slot"])
    assert len(placed) == odd_docs.count()
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    before = dict(sharding.assign_shards(spark.range(20_000), 16, ["id"]).select("id", "shard").collect())
    after = dict(sharding.assign_shards(spark.range(20_000), 17, ["id"]).select("id", "shard").collect())
    moved = sum(before[i] != after[i] for i in before) / len(before)
    assert 1 / 17 <= moved < 0.2
    assert sharding.assign_shards(odd_docs.limit(0), 7, ["doc_id"]).count() == 0


def test_many_shards_are_even(spark):
    counts = sharding.assign_shards(spark.range(20_000), 1024, ["id"]).groupBy("shard").count().collect()
    assert len(counts) == 1024 and {row["count"] for row in counts} == {19, 20}
    # The ring is divided from 129 shards on, which moves more rows than usual, but leaves most in place.
    before, after = (dict(sharding.assign_shards(spark.range(20_000), n, ["id"]).select("id", "shard").collect()) for n in (128, 129))
    assert sum(before[i] != after[i] for i in before) / len(before) < 0.5


def test_simhash_groups_equal_brute_force(spark, odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    prints = simhash.fingerprints([row["text"] for row in rows], 4)
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in np.flatnonzero(np.bitwise_count(prints ^ p) <= 4)) for p in prints]
    first = defaultdict(lambda: None)
    for row, g in zip(rows, group, strict=True):
        if row["doc_id"] is not None:
            first[g] = row["doc_id"] if first[g] is None else min(first[g], row["doc_id"])
    found = Counter(map(tuple, simhash.near_duplicate_groups(odd_docs).collect()))
    assert found == Counter((row["doc_id"], int(p.astype(np.int64)), first[g])
                            for row, p, g in zip(rows, prints, group, strict=True))
    kept = simhash.one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(set(group))


def test_close_fingerprints_are_found_once(spark):
    pick = random.Random(2)
    base = [pick.getrandbits(64) for _ in range(20)]
    values = {b ^ sum(1 << i for i in pick.sample(range(64), pick.randint(0, 5))) for b in base for _ in range(12)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    pairs = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "p long"), "p", 4).collect()
    mask = (1 << 64) - 1
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 4}
    assert len(pairs) == len(expected) and {tuple(pair) for pair in pairs} == expected


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links.unionByName(spark.createDataFrame([(900, 901)], links.schema)), "a", "b").collect()
    assert {tuple(row) for row in found} == {(i, 0) for i in range(201)} | {(900, 900), (901, 900)}


def test_repeated_lines_equal_brute_force(spark):
    pick = random.Random(3)
    base = ["".join(pick.choice("abcé ") for _ in range(12)).strip() for _ in range(6)]

    def changed(line: str) -> str:
        i = pick.randrange(len(line))
        return pick.choice([line, line[:i] + line[i + 1 :], line[:i] + "c" + line[i:], line[:i] + "b" + line[i + 1 :]])

    docs = [(i, "\n".join(changed(changed(pick.choice(base))) for _ in range(4))) for i in range(50)]
    docs += [(60, "a"), (61, "bé\nb"), (62, "xyz\nxy\n\nx"), (63, "Hume\nHome"), (100, None), (101, ""), (None, "abc\nabcabcabcabcabc")]

    def close(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    lines = [(d, i, line.strip()) for d, text in docs for i, line in enumerate((text or "").split("\n")) if line.strip()]
    expected = {(d, i) for n, (d, i, line) in enumerate(lines) if any(close(line, other) for _, _, other in lines[:n])}
    found = line_dedup.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(row["doc_id"], row["line"]) for row in found} == expected and len(found) == len(expected)


def test_short_lines_repeat_exactly(spark):
    docs = [(1, "Home\n\nx\nA line of more than twenty characters"), (2, " Home \nHume\n\nx\nA line of more than twenty character")]
    found = line_dedup.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), min_chars=20).collect()
    assert {tuple(row) for row in found} == {(2, 0, 0, 1, 0), (2, 3, 0, 1, 2), (2, 4, 1, 1, 3)}


def test_very_long_lines_one_character_apart(spark):
    line = _prose(9, 40_000)
    assert len(line) > 200_000
    docs = [(1, line), (2, line[:150_000] + "é" + line[150_000:]), (3, line[:-5] + line[-4:]), (4, "y" + line[1:-1])]
    found = line_dedup.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {tuple(row) for row in found} == {(2, 0, 1, 1, 0), (3, 0, 1, 1, 0)}
    assert line_dedup.repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_longest_url_rule_decides(spark):
    rules = [("allow", "com/"), ("block", "a.com/en/"), ("allow", "www.a.com/en/x"), ("block", "net/")]
    urls = {"http://A.com/en/1?q": ("a.com/en/", "block"), "http://www.a.com/en/xy#t": ("www.a.com/en/x", "allow"),
            "http://ba.com/en/": ("com/", "allow"), "http://a.com/en": ("com/", "allow"), "net/x": (None, "allow"),
            "ftp://x.net/": ("net/", "block"), "http://x.net": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(url, 1) for url in urls], "url string, host int")
    found = url_filter.judge_urls(pages, rules).collect()
    assert {row["url"]: (row["rule"], row["verdict"]) for row in found} == urls


def test_mix_reaches_its_targets(spark, odd_docs):
    rows = mixing.mix_sources(odd_docs, word_count(F.col("text"))).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for row in rows:
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["size"] * row["repetitions"]
        target[row["source"]] = row["target"]
        assert 0 <= row["repetitions"] <= 3
    assert len(rows) == odd_docs.count() and sum(target.values()) == pytest.approx(sum(sizes.values()))
    for source in sizes:
        largest = max(row["size"] for row in rows if row["source"] == source)
        assert target[source] <= 3 * sizes[source] + 1e-6
        assert abs(taken[source] - target[source]) <= 2 * largest
    assert mixing.mix_sources(odd_docs.limit(0), word_count(F.col("text"))).count() == 0


def test_capped_targets_are_reshared(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 90), (None, 0)], "source string, source_size long")
    found = {row["source"]: row["target"] for row in mixing.source_targets(sizes, (1, 2, 3), 3).collect()}
    assert found == {"a": 30.0, "b": 800.0, "c": 270.0, None: 0.0}


def test_quality_counts_equal_brute_force(spark, odd_docs):
    found = quality_rules.apply_quality_rules(odd_docs).collect()
    for row in found:
        words = (row["text"] or "").split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        count = Counter(windows)
        covered = {i + k for i, window in enumerate(windows) if count[window] > 1 for k in range(3)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))
    passing = quality_rules.passing_documents(odd_docs)
    assert passing.columns == odd_docs.columns and passing.count() == sum(row["kept"] for row in found) > 0


def test_shouting_and_symbols_are_rejected(spark):
    good = ("The house is on the hill, and it was built by a man that had come from the north. " * 1
            + _prose(8, 80) + ".")
    rows = [("good", good), ("loud", good.upper()), ("symbols", " ".join(w + "$$$" for w in good.split()))]
    found = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "name string, text string")).collect()
    assert {row["name"]: row["kept"] for row in found} == {"good": True, "loud": False, "symbols": False}


def test_reparameterised_questions_are_found(spark):
    ask = "If {} buys {} apples and {} eats {} apples, how many apples does {} have left after {} hours?".format
    items = spark.createDataFrame([(1, ask("Alice", 12, "Bob", 5, "Alice", 3)), (2, None), (3, "too short")],
                                  "item_id long, text string")
    texts = {"same": ask("Alice", 12, "Bob", 5, "Alice", 3), "renamed": "Hm. " + ask("Carol", 30, "Dave", 7, "Carol", 9),
             "mixed": ask("Carol", 30, "Dave", 7, "Zed", 9).replace("12", "1"), "other": _prose(4, 200), "none": None, "empty": ""}
    docs = spark.createDataFrame(list(texts.items()), "item_id string, text string")
    left = {row["item_id"] for row in decontamination.without_benchmark(docs, items).collect()}
    assert {"other", "none", "empty"} <= left and not left & {"same", "renamed"}


def test_text_without_common_words_is_rejected(spark):
    pick = random.Random(5)
    rare = " ".join("".join(pick.choice("abcdefghilmnoprstu") for _ in range(pick.randint(4, 7))) for _ in range(150))
    rows = [("keywords", f"Big {rare}, and so on."), ("prose", f"Big {_prose(9, 150)}, and so on.")]
    found = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "name string, text string")).collect()
    assert {row["name"]: row["kept"] for row in found} == {"keywords": False, "prose": True}
    assert all(row["character_distance"] <= 0.2 for row in found)


def test_each_copy_of_a_question_counts_by_itself(spark):
    ask = "If {} buys {} apples and {} eats {} apples, how many apples does {} have left after {} hours?".format
    same, renamed = ask("Alice", 12, "Bob", 5, "Alice", 3), ask("Carol", 30, "Dave", 7, "Carol", 9)
    items = spark.createDataFrame([(1, same)], "item_id long, text string")
    texts = {"both": f"{same}\n{renamed}", "far apart": f"{renamed} {_prose(5, 300)}. {same} {_prose(6, 50)}",
             "longer name": f"{same} " + renamed.replace("Dave", "little Dave"), "other": _prose(4, 200)}
    docs = spark.createDataFrame(list(texts.items()), "item_id string, text string")
    assert {row["item_id"] for row in decontamination.without_benchmark(docs, items).collect()} == {"other"}


def test_questions_are_found_whatever_their_capitals(spark):
    ask = "{0} has 12 apples. {0} gives 5 apples to {1}. How many apples does {0} have left?".format
    once = "{} has 12 apples and eats 5 of them after lunch. {} wants to know how many are left.".format
    items = spark.createDataFrame([(1, ask("Maria", "John")), (2, once("Maria", "John"))], "item_id long, text string")
    texts = {"same": ask("Maria", "John"), "renamed": ask("Peter", "Ann"), "small": ask("Maria", "John").lower(),
             "large": ask("Maria", "John").upper(), "first words only": once("Peter", "Ann"),
             "in a text with titles": "Read more in How We Count. " + ask("Peter", "Ann"), "other": _prose(4, 200)}
    docs = spark.createDataFrame(list(texts.items()), "item_id string, text string")
    assert {row["item_id"] for row in decontamination.without_benchmark(docs, items).collect()} == {"other"}


def test_classifiers_tell_held_out_texts_apart(spark):
    pick = random.Random(1)
    rows = []
    for i in range(400):
        words, bad = _prose(i, 40).split(), i % 4 == 0
        if bad:  # invented insults, misspelt now and then
            words[pick.randrange(40)] = words[pick.randrange(40)] = pick.choice(["grumblefool", "grumblefoool", "grumblfool"])
        rows.append((i, " ".join(words), int(bad), int(not bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "toxic", "quality").where("doc_id < 300")
    for model, label in ((train_toxicity(docs, labels), "toxic"), (train_quality(docs, labels), "quality")):
        scored = table.where("doc_id >= 300").select(label, model.column(F.col("text")).alias("score")).collect()
        right = [row["score"] for row in scored if row[label]]
        wrong = [row["score"] for row in scored if not row[label]]
        assert np.mean([r > w for r in right for w in wrong]) > 0.9
    odd = spark.createDataFrame([(None,), ("",), (" ",), ("x" * 700_000,)], "text string")
    assert all(0 <= row[0] <= 1 for row in odd.select(model.column(F.col("text"))).collect())


def test_training_without_both_labels_gives_their_share():
    features = Features((3,), True, True)
    assert train([], [], features).scores(["a"])[0] < 0.01
    assert train(["a", "b"], [1, 1], features).scores(["c", None]).min() > 0.8


def test_pipeline_keeps_columns_and_handles_odd_and_empty_tables(spark, odd_docs, odd):
    for docs in (odd_docs, odd_docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            result = stage(spark, docs, odd)
            assert set(docs.columns) <= set(result.columns)
            docs = corpus_pipeline.staged(result, "test-stage")
        assert "slot" in docs.columns


def test_text_digest_is_that_of_the_kept_bytes(spark, sf0001):
    from lakeshore.llm import jobs

    rows = jobs.repeated_span_removal(spark, sf0001).where("n_removed = n_bytes").collect()
    assert {row["kept_sha256"] for row in rows} <= {hashlib.sha256(b"").hexdigest()}


@pytest.mark.parametrize("most_broadcast", [decontamination.MAX_BROADCAST_WINDOWS, 0])
def test_short_questions_are_found_word_for_word(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", most_broadcast)
    items = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "What is 2 + 2?"), (3, "?!"), (4, None), (5, "Why?"),
                                   (6, "Which long river runs through the middle of the old town?")], "item_id int, text string")
    docs = spark.createDataFrame([
        (1, "A quiz: who wrote HAMLET? I do not know."), (2, "what is 2 + 2"), (3, "What is 2 + 3? Who wrote it? Hamlet."),
        (4, None), (5, ""), (6, "Tell me why"), (7, "Q: which long river runs through the middle of the old town? A: none"),
    ], "doc_id int, text string")
    found = decontamination.contaminated_texts(docs, items)
    held = docs.join(found, decontamination.text_key(F.col("text")) == found["text_key"]).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, held)) == [(1, 1), (2, 2), (6, 5), (7, 6)]


def test_capped_sources_take_no_fourth_copy(spark):
    rows = [(i, "a", 0 if i % 3 == 0 else 2) for i in range(3003)] + [(5000 + i, "b", 1000) for i in range(40)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, words long"), F.col("words"),
                               key=["doc_id"], weights=(9, 1))
    assert mixed.where("source = 'a'").agg(F.min("repetitions"), F.max("repetitions")).first() == (3, 3)
