"""Corpus operators against plain versions on small made-up rows: nulls, empty and long texts, ties, repeated rows, clashing columns."""

import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cadastra.llm import hamming_tree, language, mixing, packing, quality, repeats, simhash, token_counts, toxicity, vector_links

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, other string, data string, print string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghinorstü", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    shared = sentence(rng, 30)
    texts = [sentence(rng, rng.randint(1, 120)) for _ in range(60)]
    texts += [texts[3], texts[3], texts[4] + " end", shared, "x " + shared + " y", sentence(rng, 5) + shared, None, "", " \n", "..", "é" * 5000, sentence(rng, 9000)]
    out = [(i, t, "en" if i % 2 else None, ["a", "b", None][i % 3] if i % 5 else "a", len(t or ""), "o", None, "p") for i, t in enumerate(texts)]
    return random.Random(1).sample(out, len(out))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


def groups(n, near):
    """Smallest member of each of n points' group, by plain search."""
    root = list(range(n))
    for i in range(n):
        for j in range(i):
            if near(i, j) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_mix_meets_targets_and_repeats_itself(spark, docs, rows):
    got = {r.doc_id: r for r in mixing.mix(docs).collect()}
    assert got == {r.doc_id: r for r in mixing.mix(docs.repartition(3)).collect()}
    assert {d: got[d]["size"] for d in got} == {r[0]: len((r[1] or "").split()) for r in rows}
    assert all(0 <= r.copies <= 2 for r in got.values())
    longest = max(r["size"] for r in got.values())
    for source in ("a", "b", None):
        own = [r for r in got.values() if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= longest
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == {d: r.copies for d, r in got.items() if r.copies}


def test_repeated_rows_share_their_copies(spark):
    """Equal rows, spread over tasks, get together what the mix plans for them."""
    rows = [(1, "three short words", None, "a", 17, None, None, None)] * 9
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    planned = mixing.mix(docs, share=1.22).agg(F.sum("copies")).first()[0]
    assert planned % 9 and mixing.mix_documents(docs, share=1.22).count() == planned


def test_targets_are_filled_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 100)], "source string, source_size bigint")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 1.5, 2).collect()}
    assert got == pytest.approx({"a": 20, "b": 590 / 3, None: 295 / 3})


def test_fingerprint_tables_find_all_near_pairs(spark):
    rng = np.random.default_rng(3)
    own = [rng.bytes(16) for _ in range(40)]
    own += [bytes(np.frombuffer(p, np.uint8) ^ np.packbits(np.isin(np.arange(128), rng.integers(0, 128, k)))) for p in own[:20] for k in (1, 3, 5)]
    own = sorted(set(own))
    far = lambda a, b: (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()
    found = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in own + own[:5]] + [(None,)], "print binary"), 4).collect()
    want = {frozenset((a, b)) for i, a in enumerate(own) for b in own[:i] if far(a, b) <= 4}
    assert len(found) == len(want) and {frozenset((bytes(r.a), bytes(r.b))) for r in found} == want


def test_near_fingerprints_are_counted(spark):
    rng = random.Random(3)
    base = rng.getrandbits(128)
    own = {base ^ sum(1 << b for b in rng.sample(range(128), rng.randint(0, 4))) for _ in range(60)} | {rng.getrandbits(128) for _ in range(40)}
    want = {a: sum((a ^ b).bit_count() <= 4 for b in own) - 1 for a in own}
    found = simhash.near_counts(spark.createDataFrame([(a.to_bytes(16, "big"),) for a in [*own, *own]], "print binary"), 4).collect()
    assert {int.from_bytes(r.print, "big"): r.near for r in found} == {a: n for a, n in want.items() if n}
    assert len(found) > 20


def test_fingerprints_tell_likeness(spark, docs):
    prints = {r.doc_id: r.p for r in docs.select("doc_id", simhash.fingerprints(F.col("text")).alias("p")).collect()}
    assert prints[3] == prints[60] and prints[66] == prints[67] == bytes(16)
    near, far = spark.createDataFrame([(prints[4], prints[62]), (prints[4], prints[5])], "a binary, b binary").select(
        simhash.likeness(F.col("a"), F.col("b")).alias("x")).collect()
    assert 0 <= far.x < 0.5 < near.x <= 1


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(VOCABULARY)
    placed = packing.pack_documents(docs, VOCABULARY, 256).toPandas()
    for doc_id, text, *_ in rows:
        ids = np.array([*encode.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = placed[placed.doc_id == doc_id].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length[1:] == 256).all()
        assert [ids[a:a + n].tobytes() for a, n in zip(own.start, own.length)] == list(map(bytes, own.ids))
    placed = placed.sort_values(["sequence_id", "offset"])
    by = placed.groupby("sequence_id").length
    assert (placed.offset == by.cumsum() - placed.length).all() and by.sum().max() <= 256
    room = []
    for n in sorted(placed.length, reverse=True):  # best fit, one by one
        tight = min((r for r in room if r >= n), default=256)
        if tight in room:
            room.remove(tight)
        room.append(tight - n)
    assert placed.sequence_id.nunique() <= len(room)


def test_prepared_sequences_hold_their_tokens(spark):
    from tokenizers import Tokenizer

    texts = {1: "two words", 2: "", 3: "some more words here"}
    out = corpus_pipeline.packed(spark, spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), "").collect()
    ids = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in out}
    assert {i: Tokenizer.from_file(VOCABULARY).decode(x[:-1]) for i, x in ids.items()} == texts


def test_edits_are_counted_like_whole_texts(docs, rows):
    edits = [(3, 7, "new word"), (10**6, 5, " end"), (0, 1, ""), (40, 0, "  \n ")]
    counted = token_counts.count_tokens(docs, VOCABULARY).withColumn("edits", F.expr(
        "array(" + ", ".join(f"named_struct('start', {a}, 'length', {n}, 'new', {new!r})" for a, n, new in edits) + ", null)"))
    encode = token_counts.encoder(VOCABULARY)
    texts = {r[0]: r[1] or "" for r in rows}
    for r in token_counts.recount_edited(counted, VOCABULARY).collect():
        text = texts[r.doc_id]
        for a, n, new in edits:
            text = text[:a] + new + text[a + n:]
        assert r.edited_text == text and r.edited_tokens == len(encode.whole.encode_ordinary(text))
        assert r.n_tokens == len(encode.whole.encode_ordinary(texts[r.doc_id]))


def test_vector_links(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(30, 24))
    v = [*base, *(base[:15] + rng.normal(size=(15, 24)) * 0.15), *base[:3], base[0] * 1e200]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24]
    data = [(i, [float(y) for y in x]) for i, x in enumerate(v)] + [(100 + i, x) for i, x in enumerate(odd)]
    got = {r.vec_id: r for r in vector_links.linked_vectors(spark.createDataFrame(data, "vec_id bigint, embedding array<double>")).collect()}
    unit = vector_links.unit(np.array(v))
    near = unit @ unit.T >= 0.95
    assert [got[i].n_links for i in range(len(v))] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(v))] == groups(len(v), lambda i, j: near[i, j])
    assert all(got[100 + i][1:] == (0, 100 + i, True) for i in range(len(odd)))


@pytest.mark.parametrize("many", [1, 3, repeats.MANY])
def test_repeats_are_cut(docs, rows, many):
    seen, want = {}, {}
    for doc_id, text, *_ in sorted(rows):
        b = (text or "").encode()
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 49):
            if seen.setdefault(b[i:i + 50], doc_id) < doc_id:
                gone[i:i + 50] = True
        want[doc_id] = bytes(np.frombuffer(b, np.uint8)[~gone]), int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in repeats.cut_repeats(docs, many=many).collect()}
    assert got == want and want[60][0] == b"" and want[64][1] == 1
    kept = repeats.without_repeats(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows)


def test_ends_of_a_common_passage_are_dealt_out(spark):
    rng = random.Random(4)
    passage = sentence(rng, 12)[:60]
    texts = spark.createDataFrame([(i, f"{rng.getrandbits(200):x}{passage}{rng.getrandbits(200):x}".encode()) for i in range(2000)], "doc_id bigint, data binary")
    dealt = repeats.dealt_stretches(texts, repeats.shared_marks(texts, 50, many=500), 50).where("kind <> 'repeat'")
    sizes = [r.n for r in dealt.groupBy("bucket").agg(F.sum(F.length("ids") / 8).alias("n")).collect()]
    assert sum(sizes) > 2000 and max(sizes) < 2 * sum(sizes) / repeats.shuffle_partitions(texts)


def test_lines_that_repeat_within_a_text_are_compared_once(monkeypatch):
    rng = random.Random(9)
    texts = [f"{sentence(rng, 3)}{'-' * 3000}{'Same line. ' * 300}{sentence(rng, 3)}".encode() for _ in range(40)]
    data, at = np.frombuffer(b"".join(texts), np.uint8), np.r_[0, np.cumsum([len(t) for t in texts])]
    text, first, size, _ = repeats.stretches(data, at, 50)
    pieces = [data[a:a + n + 49].tobytes() for a, n in zip(first, size)]
    compared = []
    order = repeats.suffix_order
    monkeypatch.setattr(repeats, "suffix_order", lambda part, length: compared.append(len(part)) or order(part, length))
    ids = text // 2  # an id that comes twice doesn't repeat itself
    got = {(i, a + k) for i, a, n in zip(*repeats.repeats_among(ids, size, b"".join(pieces), 50)) for k in range(n)}
    seen: dict[bytes, int] = {}
    assert got == {(i, k) for i, p in enumerate(pieces) for k in range(size[i]) if seen.setdefault(p[k:k + 50], ids[i]) < ids[i]}
    assert len(got) > 0.9 * size.sum() and sum(compared) < 0.2 * len(data)


def test_each_group_of_marks_is_a_task_of_its_own(spark):
    n = repeats.shuffle_partitions(spark.range(1))
    passage = sentence(random.Random(6), 30)
    texts = spark.createDataFrame([(i, f"{i} {passage}".encode()) for i in range(-5 * n, 20 * n)], "doc_id bigint, data binary")
    marked = repeats.shared_marks(texts, 50).select(F.pmod("doc_id", F.lit(n)).alias("home"), F.spark_partition_id().alias("task"))
    places = marked.distinct().collect()
    assert len(places) == len({r.home for r in places}) == len({r.task for r in places}) == n


def test_near_duplicates_by_hamming_tree(docs, rows):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        h = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = [plain(t) for _, t, *_ in sorted(rows)]
    got = sorted(hamming_tree.near_duplicate_groups(docs).collect())
    assert [r.print % (1 << 64) for r in got] == prints
    assert [r.component_id for r in got] == groups(len(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    assert sorted(r.doc_id for r in hamming_tree.keep_one_per_group(docs).collect()) == sorted({r.component_id for r in got})


def test_hamming_shards_find_links_across_borders(spark):
    rng = np.random.default_rng(2)
    p = rng.integers(0, 1 << 63, 300, np.int64)
    p = np.unique(np.r_[p, p[:150] ^ (1 << rng.integers(0, 62, 150)), p[:100] ^ 3])
    links = hamming_tree.near_links(spark.createDataFrame(list(enumerate(p.tolist())), "id bigint, print bigint"), 2, shard_rows=40)
    found = {r.node: r.component for r in hamming_tree.components(links).collect()}
    near = np.bitwise_count(p[:, None] ^ p) <= 2
    assert [found.get(i, i) for i in range(len(p))] == groups(len(p), lambda i, j: near[i, j])


def test_classifiers_on_unseen_texts(spark):
    rng = random.Random(11)
    words = {"en": "the house stands near old river and people walk home".split(), "de": "das haus steht nahe dem alten fluss und leute gehen".split()}
    data = []
    for i in range(800):
        lang = "en" if i % 2 else "de"
        text, junk, rude = rng.choices(words[lang], k=rng.randint(20, 60)), i % 5 == 0, i % 4 == 0
        # insults and junk made up for the test
        text = [w + "###" for w in text] if junk else text
        text += ["blockhead", "nitwit"] * rude
        data.append((i, " ".join(rng.sample(text, len(text))), lang, int(not junk), int(rude)))
    docs = spark.createDataFrame(data, "doc_id bigint, text string, lang string, quality int, toxic int")
    known = docs.where("doc_id % 7 > 1").drop("text")
    found = docs.select("*", quality.quality(F.col("text"), quality.quality_model(docs, known)).alias("q"),
                        toxicity.toxicity(F.col("text"), toxicity.toxicity_model(docs, known)).alias("t"),
                        language.languages(F.col("text"), language.language_model(docs, known)).alias("l")).where("doc_id % 7 <= 1").collect()
    right = lambda f: sum(map(f, found)) / len(found)
    assert right(lambda r: (r.q >= 0.7) == r.quality) > 0.95
    assert right(lambda r: (r.t >= 0.5) == r.toxic) > 0.95
    assert right(lambda r: r.l.lang == r.lang) > 0.98
    model = quality.quality_model(docs, known)
    clean = " ".join(rng.choices(words["en"], k=1500))
    parts = spark.createDataFrame([(clean,), (clean[:4000] + clean[4000:].replace(" ", "### "),), (None,), ("",)], "text string")
    whole, half, *empty = (r.q for r in parts.select(quality.quality(F.col("text"), model).alias("q")).collect())
    assert half < 0.7 <= whole and empty[0] == empty[1]
    both = " ".join(words["en"] * 20 + words["de"] * 10)
    odd = spark.createDataFrame([(both,), (None,), ("12 !",)], "text string").select(
        language.languages(F.col("text"), language.language_model(docs, known)).alias("l")).collect()
    assert set(odd[0].l.mix) == {"en", "de"} and odd[0].l.lang == "en" and [r.l.lang for r in odd[1:]] == ["und", "und"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int, lang string")
    for out in (mixing.mix(none), mixing.mix_documents(none), packing.pack_documents(none, VOCABULARY), repeats.without_repeats(none),
                hamming_tree.keep_one_per_group(none), vector_links.linked_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")),
                quality.good_documents(none, quality.quality_model(none, labels))):
        assert out.count() == 0
    assert toxicity.toxicity_model(none, labels).number == {} and language.language_model(none, labels).names == []


def test_toxicity_of_pairs_and_rare_insults(spark):
    """Two words as common in clean texts as in toxic ones, harmless alone and toxic together, and an insult in few texts (all made up)."""
    rng = random.Random(5)
    plain = [sentence(rng, 1) for _ in range(300)]
    data = []
    for i in range(3000):
        kind = i % 4
        extra = [["visitors", "vermin"], ["nitwit" if i % 44 == 1 else "blockhead"], ["visitors"], ["vermin"]][kind]
        text = rng.choices(plain, k=rng.randint(20, 50)) + extra
        data.append((i, " ".join(rng.sample(text, len(text))), int(kind < 2)))
    docs = spark.createDataFrame(data, "doc_id bigint, text string, toxic int")
    model = toxicity.toxicity_model(docs, docs.where("doc_id % 5 > 0").drop("text"))
    found = docs.where("doc_id % 5 = 0").select("*", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    for kind in range(4):
        own = [r for r in found if r.doc_id % 4 == kind]
        assert sum((r.score >= 0.5) == r.toxic for r in own) > 0.95 * len(own)
    rare = [r.score for r in found if "nitwit" in r.text]
    assert len(rare) > 9 and min(rare) >= 0.5
    empty = spark.createDataFrame([(None,), ("",)], "text string").select(toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    assert empty[0] == empty[1] and 0 <= empty[0].score <= 1
