"""Quality rules, hard negatives and token alignment against plain versions on small made-up rows."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from cadastra.llm import alignment, hard_negatives, queries
from cadastra.llm.quality_rules import PROSE_RULES, Rule, good_by_rules, judge_documents

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
DOCS = "doc_id bigint, text string, n_words string, doc string, broken int"
WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeglmnorstüé", k=rng.randint(1, 9)))
    prose = lambda n: " ".join(rng.choice(["the", "of", "and", "is", word(), word(), word() + ","]) for _ in range(n))
    out = [prose(rng.randint(1, 200)) for _ in range(40)]
    out += [None, "", " ", "\n\n", "one", "a b", "a b a b a b", "x " * 300, "same line\nsame line\n \nsame line", "tab\tand\x0bothers\x0c\r\nhere  twice ",
            "a b   c", "# $ | <b>▁piece</b> 100%", "<|endoftext|> and <s>", "zero\0byte", "漢字かな交じり文 \U0001f600\U0001f600", " leading", "trailing ", prose(4000), out[0], out[0]]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "w", "d", 1) for i, t in texts], DOCS).repartition(4).cache()


def plain_counts(text):
    text = text or ""
    words = re.findall(WORD, text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    covered = {i + k for i, r in enumerate(runs) if times[r] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_of_texts(docs, texts):
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in judge_documents(docs).collect()}
    assert got == {i: plain_counts(t) for i, t in texts}


def test_rules_name_what_is_wrong(spark):
    prose = "the river and the old house stand there for " + " ".join(f"the word{i}" for i in range(60))
    rows = [(1, prose), (2, prose.replace("d", "d***")), (3, "too short"), (4, prose.upper().replace(" ", "!! ")), (5, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.broken for r in judge_documents(table).collect()}
    assert got == {1: [], 2: ["symbols_per_word"], 3: ["n_words", "stop_word_share"], 4: ["exclamations_per_word", "stop_word_share"], 5: ["n_words"]}
    assert [r.doc_id for r in judge_documents(table, [Rule("n_words", 0, 2)]).where("size(broken) = 0").orderBy("doc_id").collect()] == [3, 5]
    with pytest.raises(ValueError, match="unknown measure"):
        judge_documents(table, [Rule("beauty", 0, 1)])


def test_good_documents_keep_their_columns(docs):
    kept = good_by_rules(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in judge_documents(docs, PROSE_RULES).where("size(broken) = 0").collect())


def test_rules_need_no_python_and_no_shuffle(docs):
    plan = judge_documents(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Aggregate" not in plan


def test_products_are_exact():
    rng = np.random.default_rng(1)
    for size, largest in ((64, 256), (3, 2**20), (700, 5000)):
        left, right = rng.integers(-largest, largest + 1, (20, size)), rng.integers(-largest, largest + 1, (30, size))
        left[0], right[0], right[1] = largest, largest, -largest
        primes = hard_negatives.moduli(size, largest)
        parts = [hard_negatives.centred(right.T.astype(float), p).astype(np.float32) for p in primes]
        assert (hard_negatives.exact_products(left.astype(float), parts, primes) == left @ right.T).all()
    with pytest.raises(ValueError, match="don't fit"):
        hard_negatives.moduli(64, 1 << 30)


def plain_negatives(rows, is_anchor):
    known = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
             if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, label in filter(lambda r: is_anchor(r[0]), known):
        by_score = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in known)
        for s, j, _ in [x for x in by_score if x[2] == label and x[1] != i][:5]:
            fit = [x for x in by_score if x[2] != label and -50 * s <= -100 * x[0] <= -95 * s][:3]
            out += [(i, j, n, k, -s, -t) for n, (t, k, _) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [7, hard_negatives.VECTORS])
def test_negatives_lie_in_their_window(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "VECTORS", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", block)
    rng = np.random.default_rng(8)
    points = np.abs(rng.normal(size=(60, 8))).round(1)
    points[20:30] = points[0]  # ties
    rows = [(i, p.tolist(), int(i % 3)) for i, p in enumerate(points)]
    odd = [(60, None, 1), (65, [1.0] * 8, None), (70, [1.0, None] * 4, 1), (75, [float("nan")] * 8, 1), (80, [float("inf")] * 8, 1), (85, [-1.0] * 8, 2), (90, [0.0] * 8, 2)]
    table = spark.createDataFrame([(*r, "x") for r in [*rows, *odd, *rows[:9]]], "vec_id bigint, embedding array<double>, label int, own string")
    got = hard_negatives.hard_negatives(table, table["vec_id"] % 5 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows + odd, lambda i: i % 5 == 0)


def test_negatives_of_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(none, none["vec_id"] % 5 == 0).count() == 0


def plain_alignment(text):
    """Token ids and byte ranges by both tokenizers' own libraries, links by comparing ranges, and the groups' text."""
    import sentencepiece
    from tokenizers import Tokenizer

    a_tok, b_tok = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a_tok.encode_special_tokens = True
    letters = alignment.encoder(A).whole
    whole = (" " + (text or "")).encode()

    def spans(ids, data):
        ends = np.cumsum([len(d) for d in data]).tolist()
        return list(zip(ids, [0, *ends], ends)) if b"".join(data) == whole else []

    a = a_tok.encode(whole.decode(), add_special_tokens=False).ids
    b = b_tok.encode(text or "")
    piece = lambda i: bytes([int(b_tok.id_to_piece(i)[3:5], 16)]) if b_tok.is_byte(i) else b_tok.id_to_piece(i).replace("▁", " ").encode()
    a, b = spans(a, [letters.decode_single_token_bytes(i) for i in a]), spans(b, [piece(i) for i in b])
    if not text or not a or not b:
        return [], [], [], ""
    links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
    groups, start = [], 0
    for cut in sorted({e for *_, e in a} & {e for *_, e in b}):
        groups.append("|".join(",".join(str(i) for i, s, _ in side if start <= s < cut) for side in (a, b)))
        start = cut
    return a, b, links, ";".join(groups)


@pytest.mark.parametrize("block", [2000, alignment.BLOCK])
def test_alignment_of_texts(docs, texts, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK", block)
    short = [(i, t) for i, t in texts if len(t or "") < 3000]
    own = {i: plain_alignment(t) for i, t in short}
    counts = Counter(pair for _, _, links, _ in own.values() for pair in set(links))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_documents(docs.where("text is null or length(text) < 3000"), A, B).collect()}
    assert got == {i: (len(a), len(b), len([g for g in groups.split(";") if g]), len(links), sum(counts[p] == most[p[0]] for p in links),
                       sum(counts[p] for p in links), groups) for i, (a, b, links, groups) in own.items()}
    assert sum(not a for a, *_ in own.values()) >= 3


def test_long_documents_have_several_pointers():
    rng = np.random.default_rng(4)
    a, b = rng.integers(1, 6, 5000), rng.integers(1, 6, 9000)
    ends = np.cumsum(a)
    b_ends = np.unique(np.r_[np.cumsum(b)[np.cumsum(b) < ends[-1]], ends[[1999, 2000, -1]]])
    got = alignment.lockstep(ends, b_ends, np.array([2000, 5000]), np.searchsorted(b_ends, ends[[1999, -1]]) + 1)
    starts, b_starts = np.r_[0, ends[:-1]], np.r_[0, b_ends[:-1]]
    want = [(i, j) for i in range(len(ends)) for j in range(np.searchsorted(b_ends, starts[i], side="right"), np.searchsorted(b_starts, ends[i]))]
    assert list(zip(*map(np.ndarray.tolist, got[:2]))) == want
    assert got[2].sum() == len(np.intersect1d(ends, b_ends))


def test_alignment_of_no_documents(spark):
    assert alignment.align_documents(spark.createDataFrame([], DOCS), A, B).count() == 0


def test_queries_return_their_columns(spark, sf0001):
    rules = queries.document_rules(spark, sf0001)
    assert rules.columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    assert all(not (r.base_failed and r.kept) and r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in rules.collect())
    aligned = queries.token_alignment(spark, sf0001).collect()
    assert all(len(r.groups_sha256) == (64 if r.n_a else 0) for r in aligned)
    assert queries.hard_negatives(spark, sf0001).columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
