"""Each text operator against a plain version of itself, on rows made up for the tests."""

import hashlib
import random
import re
import string
from collections import defaultdict

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

import corpus_pipeline
from starforge.llm import (byte_bpe, jaccard_join, language_id, license_scan, packing, quality_rules,
                           secret_scan, sharding, token_counts, vector_neighbors)
from starforge.llm.vocabulary import SPLIT_PATTERN, parse_ranks, ranks_path

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdeilmnorstué", k=RANDOM.randint(2, 8))) for _ in range(400)]


def prose(count: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=count))


BASE = prose(120).split()
TEXTS = [None, "", " ", "one", "De la mer", *[" ".join(BASE)] * 3,
         *[" ".join(BASE[:k] + ["changed"] + BASE[k + 1:]) for k in (3, 50, 60, 117)],
         " ".join(BASE).upper(), prose(3000), "x" * 5000 + " \n\n\t end's", "\n".join([prose(9)] * 6),
         *[prose(RANDOM.randint(1, 60)) for _ in range(30)]]
SCHEMA = "doc_id long, text string, source string, spans string, ledger string, id long, `a b` int"


@pytest.fixture(scope="module")
def documents(spark):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(i * 7, text, f"s{i % 3}" if i % 5 else None, "x", "y", 1, 2) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(documents):
    return documents.limit(0)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_secrets(spark, empty):
    # Made-up credentials.
    random_run = "q7Zk2LxV9bTn4RwYc8HsJd3M"
    rows = {1: 'é password = "hunter2hunter2" x', 2: "token: short secret:token:abcdefghijkl", 3: None,
            4: f"key {random_run} and getAllCustomerNames", 5: "AKIA" + "ABCDEFGH12345678",
            6: "sum " + hashlib.sha256(b"a").hexdigest(), 7: "de305d54-75b4-431b-adb2-eb6b9e546014"}
    df = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, rows[r.doc_id][s.start:s.end]) for s in r.spans]
             for r in secret_scan.find_secrets(df).collect()}
    assert found[1] == [("assign", 'password = "hunter2hunter2')]
    assert found[2] == [] and found[3] == [] and found[7] == []
    assert found[4] == [("random", random_run)]
    assert found[5][0][0] == "access"
    assert [kind for kind, _ in found[6]] == ["hex"]
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(df).collect()}
    assert clean[1] == 'é [secret]" x' and clean[3] is None
    assert secret_scan.find_secrets(empty).count() == 0


# Names, paths and constants as they stand in real texts.
NAMES = """
src/main/java/com/acme/FooBarFactory org/wiki/History_of_France /usr/lib/x86_64-linux-gnu/libstdc++ MAX_RETRY_COUNT_V2_DEFAULT
/etc/nginx/sites-enabled/default /var/log/apache2/error_log getAllCustomerNamesByRegion internationalization_settings
https/www/example/products/2024/summer-sale application/vnd.openxmlformats-officedocument AbstractSingletonProxyFactoryBean
com/questions/11828270/how-do-i-exit-vim node_modules/react-dom/umd/react-dom /home/ubuntu/projects/webapp/static/css
DEFAULT_CONNECTION_TIMEOUT_MS HTTP_PROXY_AUTHENTICATION_REQUIRED user-profile-settings-panel-v3 dev/null/2020-01-01/backup-files
Donaudampfschifffahrtsgesellschaft Rindfleischetikettierung anticonstitutionnellement electroencefalografista
spark/sql/catalyst/expressions/Literal ResNet50-ImageNet-pretrained-v2 /2019/05/17/new-york-times-best-sellers
MACOSX_DEPLOYMENT_TARGET CMAKE_CXX_STANDARD_REQUIRED python3-dev-build-essential libgtk-3-0_3_24_20-0ubuntu1
onClickSubmitButtonHandler XMLHttpRequestEventTarget getElementsByClassName addEventListenerOptions
/blog/2018/11/machine-learning-for-beginners en-US/docs/Web/JavaScript/Reference/Global_Objects
tests/unit/test_user_authentication github/workflows/continuous-integration LICENSE-APACHE-2-0-header
kubernetes-dashboard-token-controller INSERT_INTO_SALES_ORDER_DETAIL customer_id_2021_q3_report_final
/dp/category/books-and-magazines/page-12 org/apache/hadoop/fs/FileSystem WindowsPowerShellExecutionPolicy
SELECT_COUNT_FROM_ORDERS_TABLE usr/local/share/man/man1 Mozilla/5-0-compatible-MSIE-10-0-Windows-NT-6-2
com/watch/list/recommended-videos-for-you the-quick-brown-fox-jumps-over-the-lazy-dog BasicAuthenticationFilterChain
shared/components/NavigationBar/index images/2022/03/IMG_20220315_142530 DSC00012-copy-edited-final-version
utf8mb4_unicode_ci_collation openssl-1-1-1k-source-distribution intel-core-i7-9700K-processor-8-cores
""".split()


def test_names_and_paths_are_no_secrets_but_random_keys_are(spark):
    chance = random.Random(4)
    alphabets = {"letters and digits": (string.ascii_letters + string.digits, 16), "base 64": (
        string.ascii_letters + string.digits + "+/", 24), "base 32": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 32)}
    # Made-up keys.
    keys = ["".join(chance.choices(letters, k=length)) for letters, length in alphabets.values() for _ in range(300)]
    df = spark.createDataFrame([(i, f"see {run} here") for i, run in enumerate(keys + NAMES)],
                               "doc_id long, text string")
    found = {r.doc_id for r in secret_scan.find_secrets(df).collect() if r.spans}
    assert len(NAMES) >= 50 and max(found) < len(keys) and len(found) >= 0.98 * len(keys)


def test_random_letters_of_one_case_are_secrets(spark):
    # Made-up keys.
    keys = ["".join(random.Random(k).choices("abcdefghijklmnopqrstuvwxyz", k=24)) for k in range(100)]
    keys += [key.upper() for key in keys]
    names = ["internationalization_settings", "MAXIMUM_CONNECTION_ATTEMPTS", "usr/share/common/licenses/readme",
             "x" * 30, "abcdefghijklmnopqrstuvwxyz", "-" * 40, "Bundesverfassungsgericht"]
    df = spark.createDataFrame([(i, f"see {run} here") for i, run in enumerate(keys + names)],
                               "doc_id long, text string")
    found = {r.doc_id for r in secret_scan.find_secrets(df).collect() if r.spans}
    assert len(found) >= 0.98 * len(keys) and max(found) < len(keys)


def test_shards(documents, empty):
    rows = sharding.deal_into_shards(documents, 7).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert len(rows) == len(TEXTS)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.deal_into_shards(documents.repartition(5), 7).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in rows} == {(r.doc_id, r.shard, r.slot) for r in again}
    assert sharding.deal_into_shards(empty, 7).count() == 0


@pytest.mark.parametrize("rows", [1, 2, 3, 5, 17, 100, 257])
def test_permutation_is_complete(spark, rows):
    places = spark.range(rows).select(sharding.permuted(spark, F.col("id"), rows, 3).alias("p")).collect()
    assert sorted(r.p for r in places) == list(range(rows))


def test_encoding_matches_the_library_and_decodes_exactly(documents, empty):
    import tiktoken

    with open(ranks_path(), "rb") as file:
        encoder = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(file.read()),
                                    special_tokens={})
    # Small chunks: most texts are stitched, and the long run has no boundary in any overlap.
    encoded = byte_bpe.encode_texts(documents, chunk_chars=100, overlap_chars=40)
    rows = {r.doc_id: r for r in byte_bpe.decode_ids(encoded).collect()}
    for i, text in enumerate(TEXTS):
        assert rows[i * 7].ids == encoder.encode_ordinary(text or "")
        assert bytes(rows[i * 7].decoded) == (text or "").encode()
    assert byte_bpe.encode_texts(empty).count() == 0


def test_long_texts_that_share_an_id_stay_apart(spark):
    texts = [(1, prose(60)), (1, prose(70)), (None, prose(80)), (None, prose(90)), (None, "x" * 400), (1, "y" * 300)]
    df = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(df, chunk_chars=100, overlap_chars=40)).collect()
    assert sorted(((r.doc_id, bytes(r.decoded).decode()) for r in rows), key=str) == sorted(texts, key=str)


def test_packing_keeps_every_token_once(documents, empty):
    rows = packing.pack_documents(documents, capacity=128, task_rows=20).collect()
    counts = {r.id: r.tokens for r in packing.measure_documents(documents, "doc_id", "text", "source", None)
              .collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.first_token, r.tokens))
        sequences[r.sequence].append((r.offset, r.tokens, r.doc_id))
    for doc_id, tokens in counts.items():
        end = 0
        for first, length in sorted(pieces[doc_id]):
            assert first == end
            end += length
        assert end == tokens
    for held in sequences.values():
        end = 0
        for offset, length, _ in sorted(held):
            assert offset == end
            end += length
        assert end <= 128
        texts = [TEXTS[doc_id // 7] for _, _, doc_id in held]
        assert len(set(texts)) == len(texts)
    assert packing.pack_documents(empty).count() == 0


def test_near_copies_are_packed_apart(spark):
    copies = [" ".join([*BASE[:k], "changed", *BASE[k:]]) for k in range(0, 120, 10)]
    others = [prose(100) for _ in range(40)]
    df = spark.createDataFrame([(k, text, f"s{k}") for k, text in enumerate(copies + others)],
                               "doc_id long, text string, source string")
    held = defaultdict(list)
    for row in packing.pack_documents(df).collect():
        held[row.sequence].append(row.doc_id < len(copies))
    assert max(map(sum, held.values())) == 1 and len(held) == len(copies)


def test_best_fit_takes_the_tightest_compatible_sequence():
    chance = random.Random(2)
    for _ in range(200):
        items = sorted(((chance.randint(1, 20), 1 << chance.randint(0, 4), 1 << chance.randint(0, 9))
                        for _ in range(chance.randint(1, 40))), reverse=True)
        opened = []
        for (length, source, cluster), (sequence, offset) in zip(items, packing.best_fit(*zip(*items), 20)):
            fitting = [room for room, sources, clusters in opened
                       if room >= length and not sources & source and not clusters & cluster]
            if sequence == len(opened):
                assert not fitting and offset == 0
                opened.append([20, 0, 0])
            else:
                assert opened[sequence][0] == min(fitting) and offset == 20 - opened[sequence][0]
                assert not opened[sequence][1] & source and not opened[sequence][2] & cluster
            held = opened[sequence]
            held[:] = held[0] - length, held[1] | source, held[2] | cluster


def test_any_number_of_blanks_is_encoded(spark):
    text = "a" + " " * 2_000_000 + "b"
    df = spark.createDataFrame([(1, text)], "doc_id long, text string").withColumn("source", F.lit("s"))
    row = byte_bpe.decode_ids(byte_bpe.encode_texts(df)).first()
    assert bytes(row.decoded).decode() == text
    assert packing.pack_documents(df).agg(F.sum("tokens")).first()[0] == len(row.ids)


def test_languages_on_held_out_texts(spark, empty):
    letters = {"aa": "aeioubcdf", "bb": "uoaxyzwkq"}
    rows = [(i, " ".join("".join(RANDOM.choices(letters[lang], k=5)) for _ in range(20)), lang)
            for i in range(300) for lang in [("aa", "bb")[i % 2]]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(df.where("doc_id < 200"))
    nothing = F.lit(None).cast("string")
    tested = df.where("doc_id >= 200").unionByName(
        spark.createDataFrame([(900, None, "aa"), (901, "", "bb")], df.schema))
    found = language_id.identify_languages(tested, model, "doc_id", F.col("text"), nothing, nothing)
    wrong = found.withColumnRenamed("lang", "found").join(df, "doc_id").where("found <> lang").count()
    assert found.count() == 102 and wrong <= 2
    assert language_id.identify_languages(empty, model, "doc_id", F.col("text"), nothing, nothing).count() == 0


def test_rare_languages_are_learned_from_a_large_table(spark):
    # Made-up texts: one in a thousand is Greek, and the code of one differs in case only.
    greek = "η γλώσσα είναι το μέσο με το οποίο μιλούν οι άνθρωποι μεταξύ τους "
    rows = [(i, f"{prose(12)} {i}", "aa") for i in range(3000)] + [
        (5000 + i, greek * 3 + str(i), "el") for i in range(3)] + [(6000, prose(12), "AA")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(df, language_texts=10)
    assert model[0] == ["AA", "aa", "el"]
    nothing = F.lit(None).cast("string")
    found = language_id.identify_languages(df.where("lang = 'el'"), model, "doc_id", F.col("text"),
                                           nothing, F.col("lang"))
    assert [r.lang for r in found.collect()] == ["el"] * 3


def test_no_labelled_texts_give_no_languages(spark, documents):
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    model = language_id.fit_languages(unlabelled)
    found = language_id.identify_languages(unlabelled, model, "doc_id", F.col("text"), F.col("source"),
                                           F.col("lang"))
    assert {tuple(r)[1:] for r in found.collect()} == {("und", 0.0, "und")}
    assert found.count() == corpus_pipeline.keep_known_languages(spark, unlabelled, "").count() == len(TEXTS)


def test_licenses(spark, empty):
    rows = [(1, "Some text.\nReleased under the MIT License."), (2, None), (3, "no license here at all, sir"),
            (4, "x LICENSED under the Apache License, version 2.0! Licensed under CC BY-NC 4.0.")]
    found = {r.doc_id: [(x.license, x.first_word) for x in r.licenses] for r in license_scan.find_licenses(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: [("MIT", 2)], 2: [], 3: [], 4: [("Apache-2.0", 1), ("CC-BY-NC-4.0", 9)]}
    assert license_scan.find_licenses(empty).count() == 0


# License texts as they stand in software, with made-up holders.
MIT_TEXT = """Copyright (c) 2021 Ada Example

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
BSD_THIRD = """
3. Neither the name of Example Corp nor the names of its contributors may be used to endorse or promote products
   derived from this software without specific prior written permission."""
GNU_TEXT = """# This program is free software%s you can redistribute it and/or modify it under the terms
# of the GNU %sGeneral Public License as published by the Free Software Foundation, either version %s
# of the License, or (at your option) any later version."""


def test_license_texts(spark):
    texts = {MIT_TEXT: ["MIT"], BSD_TEXT: ["BSD-2-Clause"], BSD_TEXT + BSD_THIRD: ["BSD-3-Clause"],
             BSD_TEXT.split(":")[0]: ["BSD"], MIT_TEXT + BSD_TEXT: ["BSD-2-Clause", "MIT"],
             MIT_TEXT.replace("Software", "Program").replace("substantial ", ""): [],
             MIT_TEXT.replace("free of charge", "gratis").replace("merge", "join"): ["MIT"],
             GNU_TEXT % (":", "", "3"): ["GPL-3.0"], GNU_TEXT % (";", "", "2"): ["GPL-2.0"],
             GNU_TEXT % (":", "Lesser ", "3"): ["LGPL-3.0"], GNU_TEXT % (":", "Lesser ", "2.1"): ["LGPL-2.1"],
             GNU_TEXT % (":", "Affero ", "3"): ["AGPL-3.0"],
             "licensed under the GNU General Public License, version 3": ["GPL-3.0"],
             "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": ["LGPL-3.0"],
             "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.":
                 ["CC-BY-SA-4.0"],
             "Permission to deal in the software was granted, free of charge, by the ministry.": []}
    rows = [(i, f"{lead} {text} {prose(40)}") for i, (text, lead) in enumerate(
        (text, lead) for text in texts for lead in ("", *(prose(k) for k in range(1, 17))))]
    found = {r.doc_id: [x.license for x in r.licenses] for r in license_scan.find_licenses(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    wanted = {i: names for i, names in enumerate(names for names in texts.values() for _ in range(17))}
    assert found == wanted


def test_licenses_match_the_plain_comparison(spark):
    """Edited copies of passages of every length: found exactly if enough shingles are left."""
    passages = {f"L{k:02}": prose(length) for k, length in enumerate([5, 6, 8, 11, 14, 20, 33, 40, 80, 150])}
    known = {name: [[text]] for name, text in passages.items()}

    def cut(text):
        found = [w for w in re.split(r"[^\w]+", text.lower()) if w]
        return {tuple(found[i:i + 5]) for i in range(len(found) - 4)}

    texts = []
    for text in passages.values():
        for edits in range(9):
            copy = text.split()
            for _ in range(edits):
                copy[RANDOM.randrange(len(copy))] = "edited"
            texts += [" ".join([prose(RANDOM.randint(1, 30)), *copy, prose(9)])]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(x.license, x.percent) for x in r.licenses]
             for r in license_scan.find_licenses(df, licenses=known).collect()}
    for i, text in enumerate(texts):
        shares = {name: 100 * len(cut(text) & cut(p)) // len(cut(p)) for name, p in passages.items()}
        assert found[i] == [(name, share) for name, share in shares.items() if share >= 80]


def test_pretokens_match_the_split_pattern():
    parts = ["a", "é", "漢字", "7", "½", " ", "  ", "\n", "\t", "\u00a0", "\u3000", "'", "'s", "'re", "'ll", "'Ve",
             "'d", "v", "r", "-", "…", "😀", "\x1c", "\r\n"]
    texts = ["", *["".join(RANDOM.choices(parts, k=RANDOM.randint(0, 12))) for _ in range(5000)], "'", "'l", "", ""]
    data = [text.encode() for text in texts]
    edges = np.cumsum([0, *map(len, data)])
    found = token_counts.pretoken_starts(np.frombuffer(b"".join(data), np.uint8), edges)
    wanted = [edge + len(text[:m.start()].encode()) for text, edge in zip(texts, edges.tolist())
              for m in regex.finditer(SPLIT_PATTERN, text)]
    assert found.tolist() == wanted


def test_unigram_counts_match_the_plain_recursion(spark, documents, empty):
    with open(ranks_path(), "rb") as file:
        scores = token_counts.rank_scores(parse_ranks(file.read()))
    longest = max(map(len, scores))

    def pieces(word: bytes) -> int:
        best = [(0, 0)]
        for end in range(1, len(word) + 1):
            best.append(max((best[start][0] + scores[word[start:end]], best[start][1] - 1)
                            for start in range(max(0, end - longest), end) if word[start:end] in scores))
        return -best[-1][1]

    rows = {r.doc_id: r for r in token_counts.unigram_token_counts(documents).collect()}
    for i, text in enumerate(TEXTS):
        assert rows[i * 7].n_words == len(words(text))
        assert rows[i * 7].n_tokens == sum(pieces(t.encode()) for t in regex.findall(SPLIT_PATTERN, text or ""))
    assert token_counts.unigram_token_counts(empty).count() == 0

    runs = [" " * 5000 + "x", "\n\n    if x:\n\treturn", "".join(RANDOM.choices("acgt", k=3000))]
    df = spark.createDataFrame([(i, run) for i, run in enumerate(runs)], "doc_id long, text string")
    assert {r.doc_id: r.n_tokens for r in token_counts.unigram_token_counts(df).collect()} == {
        i: sum(pieces(t.encode()) for t in regex.findall(SPLIT_PATTERN, run)) for i, run in enumerate(runs)}


@pytest.mark.parametrize("block_rows", [4096, 20])
def test_embedding_groups_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    vectors = np.concatenate([np.repeat(centres, 8, axis=0) + rng.normal(size=(96, 16)) * 0.15,
                              centres[:1], centres[:1]])
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in vector_neighbors.near_groups(df, block_rows=block_rows).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    total = sum(found[i].n_links for i in range(len(vectors)))
    assert 0.95 * links.sum() <= total <= links.sum()
    assert all(found[500 + i].n_links == 0 and found[500 + i].kept for i in range(4))
    assert vector_neighbors.near_groups(df.limit(0)).count() == 0


def test_links_at_the_threshold_are_found():
    rng = np.random.default_rng(11)
    one, other = rng.normal(size=(2, 4000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    places = [vector_neighbors.addresses(v, vector_neighbors.HASHES, vector_neighbors.TABLES,
                                         vector_neighbors.VISITS, seed=7)
              for v in (one, 0.9 * one + np.sqrt(1 - 0.81) * other)]
    met = ((places[0] == places[1][:, :, :1]) | (places[1] == places[0][:, :, :1])).any(axis=(1, 2))
    assert met.mean() > 0.995


def test_vectors_that_visit_a_bucket_twice_link_once(spark):
    # One dimension has fewer buckets than visits, 600 have more than there are bucket numbers.
    long = np.random.default_rng(3).normal(size=600)
    vectors = [[1.0], [2.0], [3.0], [-1.0], long.tolist(), (long + 0.01).tolist(), (-long).tolist()]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_neighbors.near_groups(df).collect()}
    assert found == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (0, 6)}


@pytest.mark.parametrize("block_rows", [2048, 3])
def test_similar_documents_match_all_pairs(documents, empty, block_rows):
    def shingles(text):
        found = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        return {tuple(found[k:k + 4]) for k in range(max(len(found) - 3, bool(found)))}

    sets = [shingles(text) for text in TEXTS]
    group = list(range(len(sets)))
    for i, one in enumerate(sets):
        for k, other in enumerate(sets[:i]):
            if one and other and 100 * len(one & other) >= 85 * len(one | other):
                low, high = sorted((group[i], group[k]))
                group = [low if g == high else g for g in group]
    rows = {r.doc_id: r for r in jaccard_join.similar_documents(
        documents, words=4, percent=85, block_rows=block_rows).collect()}
    assert [(rows[i * 7].n_shingles, rows[i * 7].component_id) for i in range(len(sets))] == [
        (len(s), g * 7) for s, g in zip(sets, group)]
    assert jaccard_join.similar_documents(empty).count() == 0


def test_rows_without_an_id_take_part_everywhere(spark):
    copies = [(None, " ".join(BASE)), (3, " ".join(BASE)), (None, " ".join([*BASE, "more"])), (None, prose(90)),
              (None, prose(80)), (9, prose(70))]
    df = spark.createDataFrame([(i, text, f"s{k}", "aa", 1) for k, (i, text) in enumerate(copies)],
                               "doc_id long, text string, source string, lang string, n_chars long")
    groups = [(r.doc_id, r.component_id) for r in jaccard_join.similar_documents(df).collect()]
    assert sorted(groups, key=str) == sorted(
        [(3, 3), (None, 3), (None, 3), (None, None), (None, None), (9, 9)], key=str)
    vectors = spark.createDataFrame([(None, [1.0, 0.0]), (4, [1.0, 0.01]), (None, [0.0, 1.0])],
                                    "vec_id long, embedding array<double>")
    near = [tuple(r) for r in vector_neighbors.near_groups(vectors).collect()]
    assert sorted(near, key=str) == sorted([(None, 1, 4, False), (4, 1, 4, True), (None, 0, None, True)], key=str)
    nothing = F.lit(None).cast("string")
    for rows in (secret_scan.find_secrets(df), sharding.deal_into_shards(df, 2), byte_bpe.encode_texts(df),
                 license_scan.find_licenses(df), token_counts.unigram_token_counts(df),
                 quality_rules.measure_texts(df), packing.pack_documents(df),
                 language_id.identify_languages(df, language_id.fit_languages(df), "doc_id", F.col("text"),
                                                nothing, nothing)):
        assert sum(r.doc_id is None for r in rows.collect()) == 4
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        kept[name] = stage(spark, df, "").count()
    assert kept == {"language": 6, "quality": quality_rules.apply_rules(df).count(), "near copies": 4,
                    "secrets": 6, "packing": 6}


def test_quality_measurements_and_ablations(documents, empty):
    ledger = quality_rules.measure_texts(documents).cache()
    for r in ledger.select("text", "ledger.*").collect():
        found, places = words(r.text), defaultdict(list)
        for k in range(len(found) - 7):
            places[tuple(found[k:k + 8])].append(k)
        repeated = {w for at in places.values() if len(at) > 1 for k in at for w in range(k, k + 8)}
        lines = [line for line in (r.text or "").split("\n") if words(line)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(repeated))
    rejected = ledger.where(~quality_rules.passes("v1")).count()
    effect = {r.rule: r for r in quality_rules.ablations(ledger).collect()}
    assert 0 < effect["few_words"].rejected_alone <= effect["few_words"].rejected <= rejected
    assert quality_rules.apply_rules(documents).count() == len(TEXTS) - rejected
    assert quality_rules.apply_rules(empty).columns == empty.columns
