"""Corpus operators against brute force on small made-up texts, odd rows included."""

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sediment.llm import (
    document_quality, exact_copies, languages, mixing, near_copies, personal_data, repeats, spot_signatures, tokens,
)

SCHEMA = "doc_id bigint, text string, source string, kept string, n bigint"
VOCABULARY = [a + b for a in "ba de fi go lu mo na pi re su to vy".split() for b in "lin mar nes tok ver zan the of".split()]


def texts():
    """Made-up documents: prose, copies, shared passages, blank, NULL and very long ones."""
    rng = random.Random(7)
    say = lambda n: " ".join(rng.choices(VOCABULARY, k=n))
    passage, base = say(70), say(150)
    found = [say(rng.randint(1, 200)) for _ in range(25)]
    found += [f"{say(30)} {passage} {say(20)}" for _ in range(6)]
    found += [base, base, base.replace(" ", "\n\t"), base + " more", "x " + base, base.upper()]
    found += [None, None, "", " \n ", "ver", "ver " * 130, "ver " * 61, "tok zan " * 80, say(30_000), "1" * 200_000, "a" * 200_000]
    rng.shuffle(found)
    return {i * 3 - 20: text for i, text in enumerate(found)}


TEXTS = texts()


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with columns whose names the operators use themselves, and one repeated row."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 4}", "clash", 1) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return (text or "").encode().split()


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_exact_copies(docs, empty):
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in TEXTS.items()}
    found = {r.doc_id: r for r in exact_copies.mark_exact_copies(docs).collect()}
    for i, text in normal.items():
        same = [j for j, other in normal.items() if other == text]
        r = found[i]
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (min(same), len(same), i == min(same), sha(text))
    twice = exact_copies.mark_exact_copies(docs.union(docs))
    assert twice.where("kept").count() == len(set(normal.values()))
    assert exact_copies.mark_exact_copies(empty).isEmpty()


def test_near_copies(docs, empty):
    def brute(text):
        found = words((text or "").translate({c: c + 32 for c in range(65, 91)}))
        spans = [b" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in spans]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: brute(t) for i, t in TEXTS.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    found = near_copies.near_copy_groups(docs).collect()
    assert {r.id: (r.fp % (1 << 64), r.component_id) for r in found} == {i: (prints[i], group[i]) for i in prints}
    assert near_copies.drop_near_copies(docs.union(docs)).count() == len(set(group.values()))
    assert near_copies.near_copy_groups(empty).isEmpty()


def test_tree_finds_all_within_the_radius():
    rng = random.Random(1)
    values = [rng.getrandbits(12) for _ in range(300)]
    tree = near_copies.BKTree(values[0])
    for v in values[1:]:
        tree.add(v)
    for v in values[:40]:
        assert sorted(tree.search(v, 2)) == sorted({x for x in values if (x ^ v).bit_count() <= 2})


def test_repeated_passages(docs, empty):
    seen, want = set(), {}
    for i in sorted(TEXTS):
        own = words(TEXTS[i])
        spans = [tuple(own[k : k + 50]) for k in range(len(own) - 49)]
        gone = {p for k, s in enumerate(spans) if s in seen for p in range(k, k + 50)}
        seen.update(spans)
        want[i] = len(own), len(gone), sha(b" ".join(w for p, w in enumerate(own) if p not in gone))
    found = {r.id: (r.n_words, r.n_removed, r.sha) for r in repeats.repeated_passages(docs).collect()}
    assert found == want and sum(n for _, n, _ in want.values()) > 500
    assert repeats.repeated_passages(empty).isEmpty()


def test_tokens_round_trip(docs, empty, spark):
    path = tokens.tokenizer_file()
    odd = ["Œuvre ΣΑΣ don't <|endoftext|>x 12,5", "é    \x1c ﬁ İ", "🙂🙂 à"]
    given = dict(TEXTS) | {1000 + i: t for i, t in enumerate(odd)}
    rows = spark.createDataFrame(list(given.items()), "doc_id bigint, text string")
    tokenizer = Tokenizer.from_file(path)
    for r in tokens.encode_documents(rows, path).collect():
        ids = tokenizer.encode(given[r.id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids, r.decoded) == (len(ids), " ".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False))
    assert tokens.encode_documents(empty, path).isEmpty()


def test_the_word_table_stays_bounded_and_exact(monkeypatch):
    monkeypatch.setattr(tokens, "HALF_TABLE", 50)
    monkeypatch.setattr(tokens, "CALL_WORDS", 7)
    table, tokenizer = tokens.WordTable(tokens.tokenizer_file()), Tokenizer.from_file(tokens.tokenizer_file())
    for start in range(0, 400, 20):
        text = " ".join(["often", *(f"word{i}" for i in range(start, start + 30)), "often"])
        table.learn(set(text.encode().split()))
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert table.encode(text.encode().split()) == (len(ids), " ".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False))
        assert len(table.words) + len(table.earlier) <= 100


def test_mix_meets_its_targets(docs, empty):
    drawn = mixing.mark_draws(docs).select("row.*", "size", "target", "draws").collect()
    by_source = {}
    for r in drawn:
        assert r.size == len(words(TEXTS[r.doc_id])) and sum(d.words for d in r.draws) <= 3 * r.size
        target, taken = by_source.get(r.source, (0, 0))
        by_source[r.source] = r.target, taken + sum(d.words for d in r.draws)
    assert all(abs(target - taken) <= 1 for target, taken in by_source.values())
    mixed = mixing.mix_sources(docs).collect()
    assert sum(len(words(r.text)) for r in mixed) == sum(taken for _, taken in by_source.values())
    assert sorted(map(tuple, mixed), key=str) == sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str)
    places = [(r.part, r.shard, r.position) for r in mixing.mix_sources(docs).withColumn("part", F.spark_partition_id()).collect()]
    assert places == sorted(places) and len({p[:2] for p in places}) == len({p[1] for p in places}) > 1
    assert mixing.mix_sources(empty).isEmpty()
    assert mixing.share_out([10, 100, 100], [3, 1, 1]) == [30, 90, 90]


def test_personal_data(spark, empty):
    # Made up for the test: none of these belongs to anyone.
    text = "é mail a.b@c-d.org%x@e.fr or +1 (310) 555-4510, 10.0.0.256 10.0.0.25, 4111 1111 1111 1111 and 4111111111111112"
    rows = [(1, text, "", "", 0), (2, None, "", "", 0), (3, "", "", "", 0), (4, "7" * 300_000 + "a" * 300_000 + "@b" + ".c" * 100_000, "", "", 0)]
    found = {r.id: r.spans for r in personal_data.personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    exact = [(s.kind, text[s.start : s.end]) for s in found[1] if s.exact]
    assert exact == [("email", "a.b@c-d.org"), ("email", "%x@e.fr"), ("phone", "+1 (310) 555-4510"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111")]
    assert found[2] == found[3] == [] and [s.kind for s in found[4]] == ["email"]
    assert personal_data.personal_data(empty).isEmpty()


def test_long_secrets_are_covered_to_their_end(spark):
    # Made up for the test: no such key exists, and the run of one letter is no secret.
    value = "aB3dE6gH9k" * 70
    text = f"login with api_key={value} here"
    rows = spark.createDataFrame([(1, text), (2, "token=" + "a" * 300_000)], "doc_id bigint, text string")
    found = {r.id: r.spans for r in personal_data.personal_data(rows).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in found[1]] == [("secret", f"api_key={value}")]


def test_fingerprints_survive_edits(docs, empty):
    order = sorted(TEXTS, reverse=True)
    for r in spot_signatures.compare_edits(docs).collect():
        text, following = TEXTS[r.id] or "", TEXTS[order[(order.index(r.id) + 1) % len(order)]] or ""
        third = len(text) // 3
        assert (r.n_chars, r.edited_sha256) == (len(text), sha(text[: len(text) - third] + following[:third]))
        assert r.fingerprint == spot_signatures.as_text(spot_signatures.signatures(text))
        assert 0 <= r.near_next <= 1
        assert len(set(words(text))) < 40 or r.near_edited > 0.2
    assert spot_signatures.compare_edits(empty).isEmpty()


def test_languages_on_held_out_documents(spark, small, empty):
    found = languages.languages(spark, small).join(languages.documents(spark, small), "doc_id").where("held_out")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.where("lang IS NOT NULL").count()
    model = languages.train(spark.createDataFrame([(1, "le chat est la", "fr"), (2, "the cat is there", "en")], "id int, text string, lang string"))
    odd = [(1, None), (2, "12 -"), (3, "the cat " * 20 + "le chat est la " * 4)]
    rows = languages.identify(spark.createDataFrame(odd, "doc_id int, text string"), model).collect()
    got = {r.id: (r.lang, [s.lang for s in r.spans]) for r in rows}
    assert got == {1: ("und", []), 2: ("und", []), 3: ("en", ["en", "fr"])}
    assert languages.identify(empty, model).isEmpty()


def test_quality_follows_labels_and_sites(spark, small, docs, empty):
    found = document_quality.document_quality(spark, small).join(spark.read.parquet(f"{small}/labels.parquet").drop("toxic").withColumnRenamed("quality", "label"), "doc_id")
    assert found.where("kept = (label = 1)").count() >= 0.9 * found.count()
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert document_quality.assess(docs, labels, F.col("source"), F.lit(None)).where("quality = 1").count() == len(TEXTS)
    assert document_quality.assess(empty, labels, F.col("source"), F.lit(None)).isEmpty()
