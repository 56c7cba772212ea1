"""Text operators against brute force, the tokenizers' own libraries, exact round trips and held-out accuracy.

All texts are made up by the tests.
"""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobprep.llm import (
    lines, mixing, multi_index, quality, repeats, simhash, sketches, token_counts, token_store, word_bpe,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _key string"
ODD = [None, "", " ", "a", "a", "\n\n", "é 漢字 😀", "word " * 3000, "<|endoftext|> x", "a\x00b\x85c  d"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    words = ["".join(draw.choice("aeiourstlnmé") for _ in range(draw.randint(1, 9))) for _ in range(400)]
    made = [" ".join(draw.choices(words, k=draw.randint(1, 120))) + "." for _ in range(120)]
    return ODD + made + made[:5] + [made[7] + "\n" + made[8] + "\n" + made[9], made[7] + "\n" + made[8] + "\nnew"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i % 50 else None, t, None, ["a", "b", None][i % 3], None, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:3], DOCS)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_mix_meets_targets_and_repeats(docs):
    mix = mixing.mix(docs, [1.0, 2.0, 3.0]).toPandas()
    assert len(mix) == docs.count() and mix.copies.between(0, 3).all()
    for _, own in mix.groupby("source", dropna=False):
        assert abs((own["size"] * own.copies).sum() - own.target.iloc[0]) <= own["size"].max()
    again = mixing.mixed(docs, [1.0, 2.0, 3.0])
    assert again.columns == docs.columns and again.count() == mix.copies.sum()


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(600, 8)).round(2)
    x[5] = x[9] = x[400]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (None, x[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = multi_index.nearest(table, table.where("vec_id % 20 = 0"), k=10, share=1.0).toPandas()
    for q, own in found.groupby("query_id"):
        d = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        d[q] = np.inf
        assert own.sort_values("rank")["id"].tolist() == np.lexsort((np.arange(600), d))[:10].tolist()
    assert found.query_id.nunique() == 30
    assert multi_index.nearest(table.limit(0), table, k=3).count() == 0


def test_quality_on_held_out_documents(spark, docs):
    draw = random.Random(2)
    good = [" ".join(draw.choices(["tree", "House", "river", "and", "walks", "stone."], k=60)) for _ in range(200)]
    rows = [(i, t if i % 2 else t.upper() + "!!!") for i, t in enumerate(good)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = table.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    ranker = quality.train(table, labels.where("doc_id < 100"), F.col("quality") == 1, at_cut=0.3)
    scored = table.select("doc_id", quality.quality_score(ranker, F.col("text")).alias("s")).collect()
    assert all((r.s >= 0.3) == (r.doc_id % 2 == 1) for r in scored)
    none = quality.train(table, labels.limit(0), F.col("quality") == 1)
    assert docs.select(quality.quality_score(none, F.col("text")).alias("s")).where("s between 0 and 1").count() == docs.count()


def test_quality_learns_from_every_label(spark):
    # Made-up texts: 21,000 short ones, a third of them good.  The cut lies where a third of all labelled documents is above.
    table = spark.range(21_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "a tree, a house").otherwise("TREE!!! HOUSE!!!").alias("text"))
    blocks = spark.createDataFrame([(2, [float(i * i % 7) for i in range(5 * quality.N_FEATURES)])], "n_good int, x array<double>")
    x = np.array(blocks.first().x).reshape(5, -1)
    w = quality.fit_weights(blocks, np.zeros(quality.N_FEATURES), np.ones(quality.N_FEATURES))
    pairs = np.array([x[i] - x[j] for i in range(2) for j in range(2, 5)])
    assert np.allclose((pairs / (1 + np.exp(pairs @ w))[:, None]).mean(axis=0), 1e-3 * w, atol=1e-6)  # the least loss of all pairs
    ranker = quality.train(table, table.select("doc_id", (F.col("doc_id") % 3 == 0).alias("good")), F.col("good"))
    assert ranker.mean[3] == pytest.approx(2 / 3)  # the mean share of capitals, over all labels


def test_quality_measures_texts_before_they_meet_labels(spark, docs):
    labels = docs.select("doc_id", F.lit(True).alias("good")).distinct()
    rows = quality.labelled_features(docs, labels, F.col("good"))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("ArrowEvalPython")  # the join stands above: no text is shuffled for it
    found = {r._order: r.x for r in rows.collect()}
    texts = docs.where("doc_id is not null").select("text", F.xxhash64("doc_id", "text").alias("o")).collect()
    assert found == {r.o: quality.text_features(r.text) for r in texts}


def test_quality_computes_scores_once_for_the_cut(spark, monkeypatch):
    table = spark.range(40).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "a tree").otherwise("TREE!!!").alias("text"))
    read, plain = [], quality.quantiles
    monkeypatch.setattr(quality, "quantiles", lambda df, *args, **named: read.append(df) or plain(df, *args, **named))
    quality.train(table, table.select("doc_id", (F.col("doc_id") % 2 == 0).alias("good")), F.col("good"))
    assert "EvalPython" not in read[0].where("s is not null")._jdf.queryExecution().optimizedPlan().toString()


def test_near_duplicates_match_brute_force(spark, docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        linked = [s.id for s in rows if s.id is not None and bin((r.fp ^ s.fp) & (2**64 - 1)).count("1") <= 4]
        assert not linked or r.component <= min(linked)
    groups = len({(r.component, r.fp if r.component is None else 0) for r in rows})
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == groups
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_trie_join_in_parts(spark):
    draw = random.Random(3)
    base = [draw.getrandbits(64) for _ in range(40)]
    keys = list({b ^ sum(1 << draw.randrange(64) for _ in range(draw.randint(0, 3))) for b in base for _ in range(8)})
    keys = [k - 2**64 if k >= 2**63 else k for k in (x & (2**64 - 1) for x in keys)]
    table = spark.createDataFrame([(k,) for k in keys], "fp long")
    root = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a in keys:
            low = min(root[b] for b in keys if bin((a ^ b) & (2**64 - 1)).count("1") <= 4)
            changed, root[a] = changed or low < root[a], min(low, root[a])
    for size in (50_000, 3):  # all tries whole, and cut in parts
        found = {r.node: r.root for r in simhash.components(simhash.links(table, rows_per_trie=size)).collect()}
        assert {k: found.get(k, k) for k in keys} == root


def test_token_counts_match_the_library(texts):
    import sentencepiece

    file = tokenizer("piece_bpe_32k.model")
    own, library = token_counts.PrefixCounter(file), sentencepiece.SentencePieceProcessor(model_file=file)
    for text in [t or "" for t in texts]:
        assert own.count(text) == len(library.encode(text))
        short = text[:40]
        exact = [len(library.encode(short[:i])) for i in range(len(short) + 1)]
        assert own.prefix_counts(short) == exact
        assert own.within(short, 7) == (exact[-1], max(i for i, n in enumerate(exact) if n <= 7))


def test_new_words_are_counted_by_the_recurrence(monkeypatch):
    own = token_counts.PrefixCounter(tokenizer("piece_bpe_32k.model"))
    counted, recurrence = [], own.word_counts
    monkeypatch.setattr(own, "word_counts", lambda word: counted.append(word) or recurrence(word))
    assert own.count("river stone river") == own.prefix_counts("river stone river")[-1]
    assert {"▁river", "▁stone"} <= set(counted[:3])  # before prefix_counts: the lone blank and each word once


def test_token_store_round_trip(spark, docs, texts):
    from tokenizers import Tokenizer

    file = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    store = token_store.write_store(docs, file, 2)
    rows = sorted(token_store.read_documents(store).collect(), key=lambda r: r.start)
    assert len(rows) == docs.count() and [r.id is None for r in rows] == sorted((r.id is None for r in rows), reverse=True)
    assert all(b.start == a.start + a.n_tokens for a, b in zip(rows, rows[1:]))
    exact = {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    for r in rows:
        if r.id is not None:
            assert r.ids_crc32 == zlib.crc32(np.array(exact[r.id], dtype="<u4").tobytes())
    found = {r.id: r.ids for r in token_store.lookup(store, spark.createDataFrame([(7,), (11,), (10**9,)], "doc_id long")).collect()}
    assert found == {7: exact[7], 11: exact[11]}


def test_pair_index_encoding_matches_the_library(texts):
    own = word_bpe.PairIndexEncoder(tokenizer("word_bpe_49k.json"))
    plain = [t or "" for t in texts]
    for text, (n, ids, decoded) in zip(plain, own.encode(plain)):
        exact = own.library.encode(text, add_special_tokens=False).ids
        assert (n, ids) == (len(exact), " ".join(map(str, exact)))
        assert decoded == own.library.decode(exact, skip_special_tokens=False)


def test_ids_alone_are_the_same_with_a_small_cache(texts, docs, monkeypatch):
    file = tokenizer("word_bpe_49k.json")
    own, plain = word_bpe.PairIndexEncoder(file), [t or "" for t in texts]
    exact = [own.library.encode(t, add_special_tokens=False).ids for t in plain]
    monkeypatch.setattr(word_bpe, "IDS_KEPT", 1000)
    found = [np.frombuffer(own.encode_ids([t])[0], dtype=np.int32).tolist() for t in plain]
    assert found == exact and own.chunk_bytes < 10_000_000
    rows = docs.select("doc_id", word_bpe.token_ids(F.col("text"), file).alias("ids")).where("doc_id is not null").collect()
    assert all(r.ids == exact[r.doc_id] for r in rows)


def test_repeated_passages_match_brute_force(docs):
    rows = docs.select("doc_id", "text").collect()
    raw, size = [(r.text or "").encode() for r in rows], 40
    seen = {}
    for t in raw:
        for p in range(len(t) - size + 1):
            seen[t[p : p + size]] = seen.get(t[p : p + size], 0) + 1
    exact = []
    for r, t in zip(rows, raw):
        gone = bytearray(len(t))
        for p in range(len(t) - size + 1):
            if seen[t[p : p + size]] > 1:
                gone[p : p + size] = b"\1" * size
        exact.append((r.doc_id is None, r.doc_id or 0, len(t), sum(gone), bytes(c for c, g in zip(t, gone) if not g)))
    found = [(r.id is None, r.id or 0, r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeats.cut_repeats(docs, length=size).collect()]
    assert sorted(found) == sorted(exact)


def test_repeated_lines(spark, docs):
    long, other = "one " * 50, "two " * 30
    rows = [(1, f"{long}\nx", 0), (2, f"y\n{long}\nx\nz", 0), (3, long, 0), (4, f"{other}\n{other[:80]}", 0), (5, other, 0), (None, None, 0), (6, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, _spans int")
    cut = lines.without_repeated_lines(table, min_words=50, spans="gone")
    found = {r.doc_id: r.text for r in cut.collect()}
    assert found == {1: f"{long}\nx", 2: "y\nz", 3: "", 4: rows[3][1], 5: other, None: None, 6: ""}
    found = {r.doc_id: r.text for r in lines.without_repeated_lines(table).collect()}
    assert found == {1: f"{long}\nx", 2: "y\nz", 3: "", 4: rows[3][1], 5: "", None: None, 6: ""}
    assert lines.without_repeated_lines(docs).count() == docs.count()
    assert lines.without_repeated_lines(docs.limit(0)).count() == 0


def test_short_headers_footers_and_passages_that_begin_inside_a_line(spark):
    head, foot = "Daily news", "All rights reserved."
    passage = "end of a sentence.\nA whole line.\n\nAnother one.\nStart of"
    texts = [f"{head}\n\nbody {i}\n\nmore {i}\n{foot}\n" for i in range(4)]
    texts += [f"First {passage} this", f"Second {passage} that", f"{head}\n\n{foot}\n\n", "\n\n", "x\n\ny\n\nz", "u\n\ny\n\nv"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.text, [tuple(s) for s in r.gone]) for r in lines.without_repeated_lines(table, spans="gone").collect()}
    assert found[0] == (texts[0], [])
    for i in (1, 2, 3):
        assert found[i] == (f"\nbody {i}\n\nmore {i}", [(0, 1), (5, 7)])
    assert found[4] == (texts[4], [])
    assert found[5] == ("Second end of a sentence.\nStart of that", [(1, 4)])
    assert found[6] == ("", [(0, 5)])
    assert found[7] == ("\n\n", []) and found[8] == (texts[8], [])
    assert found[9] == ("u\n\n\nv", [(2, 3)])


def test_repeated_lines_match_brute_force(spark, docs):
    rows = sorted({(r.doc_id is not None, r.doc_id or 0, r.text) for r in docs.where("doc_id is not null and text is not null").collect()})
    seen, exact = set(), {}
    for _, i, text in rows:
        exact[i] = []
        for line in text.split("\n"):
            if line.strip(" \t\n\v\f\r"):
                if line not in seen:
                    exact[i].append(line)
                seen.add(line)
    cut = lines.without_repeated_lines(docs.where("doc_id is not null and text is not null")).collect()
    assert {r.doc_id: [x for x in r.text.split("\n") if x.strip(" \t\n\v\f\r")] for r in cut} == exact


def test_sketches_estimate_likeness(spark, docs):
    a, b = " ".join(f"w{i}" for i in range(3000)), " ".join(f"w{i}" for i in range(1000, 4000))
    row = spark.createDataFrame([(a, b)], "a string, b string").select(
        sketches.sketch(F.col("a")).alias("x"), sketches.sketch(F.col("b")).alias("y")).select(
        sketches.resemblance(F.col("x"), F.col("y")).alias("alike"), sketches.containment(F.col("x"), F.col("y")).alias("inside"),
        sketches.distinct_shingles(F.col("x")).alias("n")).first()
    assert abs(row.alike - 0.5) < 0.15 and abs(row.inside - 2 / 3) < 0.2 and abs(row.n / 2996 - 1) < 0.3
    paired = sketches.with_next(docs.select("doc_id", "text").where("doc_id is not null").distinct(), "doc_id", {"after": "doc_id"}, 20).collect()
    ids = sorted(r.doc_id for r in paired)
    assert {r.doc_id: r.after for r in paired} == dict(zip(ids, ids[1:] + ids[:1]))
