"""Training-data operators on small tables made up for the tests, odd rows included."""

import hashlib

import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopgauge.llm import bit_sliced, byte_bpe, jaccard_join, mixing, multi_index, quality, queries, secrets, token_counts, token_records, toxicity
from shopgauge.llm.word_tokens import WordTokens, tokenizer_file
from shopgauge.operators.components import connected_components

TEXTS = [None, "", " \n ", "a", "Hello, World!  It's 2 o'clock. 　ok", "élève ÜBER groß 漢字かな 🙂 é", "x" * 70_000, "ab " * 30_000, "<|endoftext|> a<|startoftext|>b", "same text", "same text", "a\x1cb\x85c \t\r\nd"]
WORDS = tokenizer_file("word_bpe_49k.json")
BYTES = tokenizer_file("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with further columns whose names the operators use themselves."""
    rows = [(i, t, "x", "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, key string").repartition(3)


def test_counts_and_records_equal_the_library(spark, docs, scratch):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(WORDS)
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    for _ in range(2):  # the second run finds every count in the cache
        got = sorted(token_counts.count_tokens(docs, WORDS, f"{scratch}/cache").collect())
        assert [r["n_tokens"] for r in got] == [len(i) for i in ids]
    assert spark.read.parquet(f"{scratch}/cache").count() == len({token_counts_key(t) for t in TEXTS})
    token_records.write_records(docs, WORDS, f"{scratch}/records", 1)
    got = sorted(token_records.read_records(token_records.read_index(spark, f"{scratch}/records"), f"{scratch}/records").collect())
    assert [r["n_tokens"] for r in got] == [len(i) + 1 for i in ids]
    assert [r["start"] for r in got] == [sum(len(i) + 1 for i in ids[:n]) for n in range(len(ids))]


def token_counts_key(text):
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", text or "").strip(" ")


def test_other_white_space_leaves_neighbours_their_ids():
    from tokenizers import Tokenizer

    library, encoder = Tokenizer.from_file(WORDS), WordTokens(WORDS)
    words = ["mot\u00a0clé", "Alpha", "beta,", "\u00a0", "gamma", "\u2003\u3000", "a\u2028b\u0085c", "delta."]
    encoder._learn([w.encode() for w in words])  # in this order, whatever a set would give
    for word in [*words, " ".join(words)]:
        ids = np.frombuffer(encoder.packed(word.encode()), encoder.dtype).tolist()
        assert ids == library.encode(word, add_special_tokens=False).ids, word


def test_damaged_record_is_noticed():
    framed = bytearray(token_records.frame(b"12345678"))
    assert token_records.unframe(bytes(framed)) == b"12345678"
    framed[14] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_records.unframe(bytes(framed))


def test_byte_tokens_equal_the_library_and_decode(docs):
    own, small = byte_bpe.ByteBpe(BYTES), byte_bpe.ByteBpe(BYTES, leaf=40)
    rnd = random.Random(5)
    mixed = ["".join(rnd.choice("ab 1,.\n'sé漢🙂") for _ in range(700)) for _ in range(40)]
    for text in [*(t or "" for t in TEXTS if t is None or len(t) < 9000), *mixed]:
        expected = own._encoding.encode_ordinary(text)
        assert small.encode(text) == expected
        assert small.decode(expected) == text.encode()
    ids = {r["doc_id"]: r["ids"] for r in byte_bpe.encode_documents(docs, BYTES).collect()}
    assert all(own.decode(ids[i]) == (t or "").encode() for i, t in enumerate(TEXTS))
    assert [ids[i] for i, t in enumerate(TEXTS) if not t] == [[], []]
    got = {r["doc_id"]: r for r in byte_bpe.digest_documents(docs, BYTES).collect()}
    assert all(got[i]["decoded_sha256"] == hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(TEXTS))


def test_classifiers_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    for job, label, least in ((queries.document_quality, "quality", 0.97), (queries.document_toxicity, "toxic", 0.97)):
        judged = job(spark, f"{data_dir}/sf0.1")
        assert judged.count() == docs.count()
        right = judged.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
        assert right > least, label
    caught = judged.where("held_out").join(labels.where("toxic = 1"), "doc_id").agg(F.count("*"), F.sum("predicted")).first()
    assert caught[1] >= 5 / 6 * caught[0]


def test_classifiers_on_odd_input(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for fit, score in ((quality.fit_quality, quality.text_quality), (toxicity.fit_toxicity, toxicity.text_toxicity)):
        scores = [r[0] for r in docs.select(score(F.col("text"), fit(docs, none))).collect()]
        assert scores == [0.5] * len(TEXTS)


def test_quality_tells_plain_prose_by_its_words(spark):
    # Invented texts: both kinds are small words without marks, so only what they say differs.
    rnd = random.Random(4)
    kinds = ["cheap deal order today best price offer".split(), "river stone evening letter window garden bread".split()]
    rows = [(i, " ".join(rnd.choice(kinds[i % 2] + ["and", "the", "with"]) for _ in range(30)), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(table.select("doc_id", "text"), table.where("doc_id < 300").select("doc_id", "quality"))
    judged = table.where("doc_id >= 300").select("quality", quality.text_quality(F.col("text"), model).alias("score")).collect()
    assert all((r["score"] >= queries.GOOD) == bool(r["quality"]) for r in judged)


def test_secrets_equal_a_plain_scan(spark, docs):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    # Invented credentials, not real ones.
    texts = ["secret: token: abcdefg", "PassWord = 'hunter22' é token=abc api_key=0123456789abcdef0123456789", "AKIA" + "B7" * 8 + " AKIAAKIA12", "f" * 23 + " " + "0a" * 12, *(t or "" for t in TEXTS)]
    rows = secrets.secret_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        text = texts[row["doc_id"]]
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        written = ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))
        assert row["base_sha256"] == hashlib.sha256(written.encode()).hexdigest(), text[:80]
    assert len(secrets.secret_report(docs).collect()) == len(TEXTS)


def test_random_keys_are_told_from_words(spark):
    rnd = random.Random(1)
    keys = [("".join(rnd.choice(string.ascii_letters + string.digits) for _ in range(32)),) for _ in range(200)]
    chance = secrets.chance_of_random(F.col("t"))
    kept = spark.createDataFrame(keys, "t string").where(chance >= 0.05).count()
    assert kept > 170
    words = [("getUserNameFromDatabaseTable",), ("some/path/to/a/long/file/name",), ("a" * 30,)]
    assert spark.createDataFrame(words, "t string").where(chance >= 0.05).count() == 0
    text = spark.createDataFrame([("token=abcdef1 mid token=abcdef2",), ("clean",), (None,)], "t string")
    masked = [r[0] for r in text.select(secrets.masked_text(F.col("t"), [0.05] * (secrets.LENGTHS + 1))).collect()]
    assert masked == ["[secret] mid [secret]", "clean", None]


def test_vector_searches(spark):
    random_ = np.random.default_rng(2)
    vectors = random_.normal(size=(700, 16)) / 4
    vectors[5] = vectors[6] = vectors[7]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(900, None, ""), (901, [float("nan")] * 16, ""), (902, [None] * 16, ""), (7, vectors[7].tolist(), "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    asked = table.where("vec_id % 50 = 0 or vec_id = 7")
    whole = np.floor(vectors * 256).astype(int)
    got = bit_sliced.top_products(table, asked, 5).collect()
    assert {r["query_id"] for r in got} == {*range(0, 700, 50), 7}
    for query in {r["query_id"] for r in got}:
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:5]
        assert [(r["vec_id"], r["score"]) for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == query] == [(i, scores[i]) for i in best]
    near = multi_index.nearest_vectors(table, asked, 20).collect()
    found = sum(r["vec_id"] in [i for i in np.argsort(-(vectors @ vectors[r["query_id"]])) if i != r["query_id"]][:20] for r in near)
    assert found >= 0.9 * 20 * len({r["query_id"] for r in near})
    few = table.where("vec_id < 3")
    assert bit_sliced.top_products(few, few, 5).count() == multi_index.nearest_vectors(few, few, 20).count() == 6
    assert bit_sliced.top_products(table.limit(0), asked, 5).count() == multi_index.nearest_vectors(table.limit(0), asked).count() == 0


def test_near_duplicates_equal_all_pairs(spark, docs, monkeypatch):
    rnd = random.Random(3)
    base = [f"w{rnd.randrange(4000)}" for _ in range(90)]
    texts = list(TEXTS)
    for _ in range(160):
        words = list(base) if rnd.random() < 0.7 else [f"w{rnd.randrange(4000)}" for _ in range(rnd.randrange(1, 60))] + base[:40]
        for _ in range(rnd.randrange(5)):
            words[rnd.randrange(len(words))] = "NEW" + str(rnd.random())
        texts.append(" ".join(words))
    sets = []
    for t in texts:
        words = (t or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    least = list(range(len(texts)))
    for _ in range(20):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    least[i] = min(least[i], least[j])
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for few in (jaccard_join.FEW, 3):  # once pair by pair, once in blocks
        monkeypatch.setattr(jaccard_join, "FEW", few)
        got = sorted(jaccard_join.near_duplicates(table).collect())
        assert [(r["n_shingles"], r["component_id"]) for r in got] == [(len(s), c) for s, c in zip(sets, least, strict=True)]
    assert jaccard_join.near_duplicates(docs.limit(0)).count() == 0


def test_versions_of_one_text_meet_a_few_times_each(spark):
    rnd = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    for copies in (100, 300):
        texts = []
        for i in range(copies):
            words = list(base)
            words[rnd.randrange(150)] = f"new{i}"
            texts.append((i, " ".join(words)))
        rows = jaccard_join.sketches(spark.createDataFrame(texts, "doc_id long, text string"))
        posts = jaccard_join.with_crowds(jaccard_join.prefixes(rows)).where("crowd is not null").collect()
        assert len(posts) > 20 * copies
        assert len({(r["crowd"], r["class"]) for r in posts}) < 5 * copies
        assert len({(r["key"], r["crowd"]) for r in posts}) == len({r["key"] for r in posts})


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in got} == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 140)}


def test_rates_reach_the_targets(spark, data_dir):
    rated = queries.document_mixing_rates(spark, f"{data_dir}/sf0.01")
    total = rated.select(F.explode("chances").alias("d", "p"), (F.col("rate") * F.col("n_tokens")).alias("n")).groupBy("d").agg(F.sum(F.col("p") * F.col("n")).alias("n")).collect()
    tokens = sum(r["n"] for r in total)
    assert all(abs(r["n"] / tokens - queries.LANGUAGES[r["d"]]) < 1e-3 for r in total)
    assert rated.agg(F.min("rate")).first()[0] > 0.99


def test_pipeline_stages_on_empty_tables(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, f"{data_dir}/sf0.001").count() == 0


def test_pipeline_keeps_a_column_called_key(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").withColumn("key", F.concat(F.lit("k"), "doc_id"))
    for _, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, f"{data_dir}/sf0.001")
    assert docs.where("key = concat('k', doc_id)").count() == docs.count() > 0


def test_rates_on_odd_input(spark, docs):
    labelled = docs.select("text", F.when(F.col("doc_id") > 3, F.lit("a")).alias("domain"))
    assert mixing.mixing_rates(docs, labelled, {"a": 1.0, "b": 2.0}, WORDS).count() == len(TEXTS)


def test_rates_equal_least_squares(spark):
    """As long as no rate would be negative, the rates are those nearest to 1 that meet the targets."""
    rnd = np.random.default_rng(1)
    chances, tokens = rnd.dirichlet([2, 2, 2], 60), rnd.integers(20, 400, 60)
    rows = [(i, int(n), c.tolist()) for i, (n, c) in enumerate(zip(tokens, chances))]
    members = spark.createDataFrame(rows, "doc_id long, n_tokens long, chances array<double>")
    rates = np.array([r["rate"] for r in mixing.fit_rates(members, [0.36, 0.34, 0.3], close=1e-7).orderBy("doc_id").collect()])
    held = chances * tokens[:, None]
    total = max(held.sum(axis=0) / [0.36, 0.34, 0.3])
    # Steps go along each document's chances, so the solution is 1 plus a mix of those that closes the gaps.
    mix = np.linalg.solve(held.T @ chances, np.array([0.36, 0.34, 0.3]) * total - held.sum(axis=0))
    assert np.allclose(rates, 1 + chances @ mix, atol=1e-4) and rates.min() > 0


def test_unreachable_targets_end_with_the_closest_rates(spark):
    members = spark.createDataFrame([(i, 10, [0.5, 0.5]) for i in range(100)], "doc_id long, n_tokens long, chances array<double>")
    rates = {round(r["rate"], 6) for r in mixing.fit_rates(members, [0.9, 0.1], tokens=1000.0).collect()}
    assert rates == {1.0}


def test_copies_do_not_sway_domains(spark):
    rows = [(f"text {i} about {'sea' if i % 2 else 'land'}", "ab"[i % 2]) for i in range(80)]
    once, often = (spark.createDataFrame(rows + [rows[5]] * n, "text string, domain string") for n in (0, 500))
    assert np.array_equal(mixing.learn_domains(often, WORDS).scores, mixing.learn_domains(once, WORDS).scores)


def test_pipeline_keeps_documents_with_null_and_repeated_ids(spark, data_dir):
    texts = ["one two three four five six", "red green blue black white grey", "north south east west up down", "salt and pepper on the table"]
    ids = [(4, 0), (4, 0), (4, 0), (None, 0), (2, 1), (5, 1), (None, 2), (None, 2), (None, 3), (4, 3), (4, 2), (None, None), (8, None)]
    table = spark.createDataFrame([(i, None if t is None else texts[t], "en", "s", 9) for i, t in ids], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each(spark, table, "").checkpoint()
    found = {(r["doc_id"], r["text"]) for r in kept.collect()}
    assert found == {(4, texts[0]), (2, texts[1]), (4, texts[2]), (4, texts[3]), (None, None), (8, None)}
    assert kept.count() == len(found)
    unnamed = table.where("doc_id is null")
    assert corpus_pipeline.keep_one_of_each(spark, unnamed, "").count() == 4
    mixed = corpus_pipeline.mix_languages(spark, kept, "").distinct()
    assert {(r["doc_id"], r["text"]) for r in mixed.collect()} == found


def test_pipeline_without_labels_keeps_every_document(spark, docs, scratch):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.keep_good_text(spark, docs, scratch).count() == len(TEXTS)


def test_pipeline_stages(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept, columns = docs, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder).checkpoint()
        assert kept.columns == columns, name
        assert kept.join(docs, "doc_id", "left_anti").count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, kept, folder).count() == kept.count() > 0.7 * docs.count()


