"""Licence scan, benchmark leaks, near copies, language and toxicity against plain versions on made-up rows."""

from __future__ import annotations

import itertools
import random
import re

from pyspark.sql import functions as F

from recordflow.llm import decontamination, language_id, license_scan, simhash, toxicity

ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "no id here"), (5, "twice"), (5, "twice")]


def words(seed, count, pool=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(pool)}" for _ in range(count)]


def test_licence_phrases_match_a_plain_search(make_docs):
    phrases = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
    texts = [
        "The MIT License, and the mit-license. MIT\nLICENSE", "permit license", "Apache. License général public license",
        "general public general public license", "license mit", "x " * 30_000 + "Apache License",
    ]
    docs = make_docs(*ODD, *enumerate(texts, 10))
    found = license_scan.scan_licenses(docs)
    assert found.count() == len(ODD) + len(texts)
    for row in found.where("doc_id >= 10").collect():
        split = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[row["doc_id"] - 10].lower())
        places = [(i, label) for label, phrase in phrases.items() for i in range(len(split))
                  if split[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row["n_words"], row["n_base"]) == (len(split), len(places))
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))


def test_a_notice_with_an_inserted_word_is_found(make_docs):
    notice = "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software and " \
             "associated documentation files (the Software), to deal in the Software without restriction"
    row = license_scan.scan_licenses(make_docs((1, notice))).first()
    assert (row["n_base"], row["labels"]) == (0, "mit")


def test_leaks_survive_changed_words_and_clean_texts_stay(spark, make_docs):
    item = words(1, 40)
    changed = [word if i % 9 else "other" for i, word in enumerate(item)]
    docs = make_docs(
        *ODD, (10, " ".join(words(2, 500) + item + words(3, 50))), (11, " ".join(words(4, 90) + changed)), (12, " ".join(words(5, 3000))),
    )
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "a b"), (7, " ".join(item))], "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark)
    assert sorted(map(tuple, found.select("doc_id", "item_id").collect())) == [(10, 7), (11, 7)]
    kept = decontamination.drop_leaks(docs, benchmark)
    assert kept.count() == docs.count() - 2 and kept.columns == docs.columns
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_an_excerpt_is_compared_in_every_window_that_holds_the_seed(spark, make_docs):
    item = words(6, 60, pool=10**6)
    excerpt = [word if i not in (2, 5, 12) else "other" for i, word in enumerate(item[20:36])]
    docs = make_docs((1, " ".join(words(7, 50) + excerpt + words(8, 50))), (2, " ".join(excerpt)), (3, " ".join(item[22:36])))
    benchmark = spark.createDataFrame([(7, " ".join(item)), (7, "another text under the same id")], "item_id long, text string")
    found = {r["doc_id"]: (r["first_word"], r["n_places"], r["similarity"]) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {1: (50, 1, 13 / 16), 2: (0, 1, 13 / 16), 3: (0, 1, 14 / 16)}


def test_some_mask_survives_any_change_of_a_fifth_of_the_words():
    for length in range(5, 17):
        masks = decontamination.MASKS[max(least for least in decontamination.MASKS if least <= length)]
        seeds = [{start + i for i, bit in enumerate(mask) if bit == "1"} for mask in masks for start in range(length - len(mask) + 1)]
        assert all(any(seed.isdisjoint(changed) for seed in seeds) for changed in itertools.combinations(range(length), length // 5))


def test_leaks_match_a_plain_comparison_of_all_windows(spark, make_docs):
    rng = random.Random(9)
    items = {n: words(n, n, pool=10**6) for n in (*range(5, 18), 40)}
    texts = {}
    for n, item in items.items():
        for _ in range(6):
            start = rng.randrange(max(1, n - 16 + 1))
            part = item[start : start + 16]
            for i in rng.sample(range(len(part)), rng.choice([len(part) // 5, len(part) // 5 + 1])):
                part[i] = "other"
            texts[len(texts)] = words(len(texts), rng.choice([0, 9]), 50) + part + words(len(texts), rng.choice([0, 9]), 50)
    texts[len(texts)] = [word if i % 5 else "other" for i, word in enumerate(items[40])]
    expected = {}
    for (doc, text), (number, item) in itertools.product(texts.items(), items.items()):
        length = min(16, len(item))
        for start, place in itertools.product(range(len(item) - length + 1), range(-length, len(text))):
            equal = sum(0 <= place + i < len(text) and text[place + i] == item[start + i] for i in range(length))
            if equal / length >= 0.8:
                first, best = expected.get((doc, number), (len(text), 0))
                expected[doc, number] = min(first, max(0, place)), max(best, equal / length)
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = decontamination.find_leaks(make_docs(*[(doc, " ".join(text)) for doc, text in texts.items()]), benchmark)
    assert {(r["doc_id"], r["item_id"]): (r["first_word"], r["similarity"]) for r in found.collect()} == expected


def test_fingerprint_agrees_with_hashes_made_by_spark(make_docs):
    text = "The QUICK brown Émile fox\tjumps over the quick brown dog"
    row = make_docs((1, text)).select(simhash.simhash(F.col("text")).alias("print")).first()
    split = re.sub("[A-Z]", lambda letter: letter[0].lower(), text).split()
    shingles = make_docs(*[(i, " ".join(split[i : i + 3])) for i in range(len(split) - 2)])
    hashes = [r[0] % (1 << 64) for r in shingles.select(F.xxhash64("text")).collect()]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert row["print"] % (1 << 64) == expected


def test_links_match_all_pairs(spark):
    rng = random.Random(3)
    prints = {0}
    for _ in range(12):  # chains and clouds of fingerprints a few bits apart
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(1 << rng.randrange(64) for _ in range(rng.choice([1, 2, 2, 3])))
            prints.add(value % (1 << 64))
    nodes = dict(enumerate(sorted(prints)))
    signed = [(value - (1 << 64) if value >> 63 else value, node) for node, value in nodes.items()]
    links = simhash._links(spark.createDataFrame(signed, "fingerprint long, node long")).collect()
    group = {node: node for node in nodes}

    def root(node):
        return node if group[node] == node else root(group[node])

    def components(pairs):
        group.update({node: node for node in nodes})
        for a, b in pairs:
            low, high = sorted((root(a), root(b)))
            group[high] = low
        return [root(node) for node in nodes]

    close = [(a, b) for a in nodes for b in nodes if a < b and (nodes[a] ^ nodes[b]).bit_count() <= 2]
    assert components((link["src"], link["dst"]) for link in links) == components(close)


def test_near_copies_of_odd_rows(make_docs):
    docs = make_docs(*ODD, (9, "no id here"), (4, "twice"))
    found = {(r["doc_id"], r["component_id"]) for r in simhash.near_copies(docs).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (None, 9), (5, 4), (9, 9), (4, 4)}
    assert sorted(r["doc_id"] or 0 for r in simhash.drop_near_copies(docs).collect()) == [0, 1, 4, 9]
    assert simhash.near_copies(docs.limit(0)).count() == 0


def test_languages_are_told_apart(spark):
    alphabets = {"aa": "abcde", "bb": "vwxyz"}
    def text(lang, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice(alphabets[lang]) for _ in range(rng.randint(2, 6))) for _ in range(60))
    rows = [(i, text(lang, i), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    model = language_id.learn_languages(spark.createDataFrame([*rows, (99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, text("aa", 500)), (2, text("bb", 501).upper()), (3, None), (4, "12 + 3"), (5, "")], "doc_id long, text string")
    found = language_id.identify_languages(asked, model)
    assert [r["lang_pred"] for r in found.orderBy("doc_id").collect()] == ["aa", "bb", "und", "und", "und"]
    nothing = language_id.learn_languages(asked.limit(0).withColumn("lang", F.lit("aa")))
    assert nothing.identify("text") == ("und", 0.0)


def test_maximal_segments_match_their_definition():
    def plain(scores, offset=0):
        best = max(((sum(scores[i:j]), -i, -j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        i, j = -best[1], -best[2]
        # the shortest of equally good segments is the maximal one
        while sum(scores[i:j - 1]) >= best[0]:
            j -= 1
        return [*plain(scores[:i], offset), (i + offset, j + offset), *plain(scores[j:], j + offset)]

    rng = random.Random(5)
    for _ in range(200):
        scores = [rng.choice([-7, -3, -2, 1, 4, 5]) + rng.random() / 100 for _ in range(rng.randint(0, 14))]
        assert [(a, b) for a, b, _ in toxicity.maximal_segments(scores)] == plain(scores)


def test_toxic_words_are_learned_and_located(spark, make_docs):
    # "grumf" stands for an insult, made up for the test
    texts = [(" ".join(words(i, 60) + (["grumf"] * 2 if i % 5 == 0 else [])), int(i % 5 == 0)) for i in range(200)]
    model = toxicity.learn_toxicity(spark.createDataFrame(texts, "text string, toxic int"), prior_words=500)
    docs = make_docs(*ODD, (10, " ".join(words(900, 40)) + " Grumf, grumf!"), (11, " ".join(words(901, 400))))
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert found[10]["score"] > 0.9 and [(p["first_word"], p["end_word"]) for p in found[10]["passages"]] == [(40, 42)]
    assert all(found[i]["score"] < 0.3 and not found[i]["passages"] for i in (1, 2, 11))
    assert toxicity.learn_toxicity(spark.createDataFrame([], "text string, toxic int")).scan("any text")[0] < 0.3
