"""Each text operator against a brute-force version, an exact round trip or held-out accuracy.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tuneloop.llm import common, context_tree, language, leaks, mixing, near, sharding, tokens, topk, toxicity
from tuneloop.llm.blocks import pack_block, unpack_block
from tuneloop.llm.pieces import PieceEncoder
from tuneloop.session import PACKAGE_DIR, shared_dir

SCHEMA = "doc_id long, text string, lang string, source string, size string, part string, label string, n_chars long"
VOCABULARY = [a + b for a in "ba ko ri ste lum or".split() for b in "na tel mi gro sh".split()]


@pytest.fixture(scope="module")
def rows():
    """Random texts with exact and near copies, shared passages, nulls, empty and long texts, equal ids and odd columns."""
    draw = random.Random(7)
    text = lambda n: " ".join(draw.choice(VOCABULARY) for _ in range(n))
    texts = [text(draw.randint(1, 120)) for _ in range(60)]
    for i in range(25):
        words = texts[i].split()
        words[draw.randrange(len(words))] = "changed"
        texts += [texts[i], " ".join(words), f"{text(9)}\n{texts[i + 25]}"]
    texts += [None, "", " \n", "ß", "a" * 300, "x " * 200, text(6000), "123 456"]
    made = [(i, t, "en", draw.choice(["a", "b", None]), "s", "p", "l", 1) for i, t in enumerate(texts)]
    return [*made, made[3], (None, texts[0], None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_near_duplicates_equal_all_pairs(docs, rows, none, width, percent):
    sets = []
    for r in rows:
        w = words_of(r[1])
        sets.append({tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    want = Counter()
    for i, r in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if label[j] == label[i] and rows[j][0] is not None]
        want[r[0], len(sets[i]), min(ids, default=None)] += 1
    got = near.near_duplicates(docs, width, percent).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, got)) == want
    assert near.near_duplicates(none).count() == 0


def test_only_texts_made_of_shared_shingles_are_compared(spark, monkeypatch):
    """Texts chained by one passage each are left out; near copies stay, however the shingles are dealt."""
    draw = random.Random(3)
    words = [[f"w{draw.randrange(10 ** 9)}" for _ in range(60)] for _ in range(40)]
    chained = [" ".join(a + b[:20]) for a, b in zip(words, words[1:])]
    near_copies = [" ".join(words[-1][20:] + [x]) for x in ("one", "two")]
    table = spark.createDataFrame([(t,) for t in chained + near_copies], "text string").repartition(3)
    for held in (near.HELD, 100):
        monkeypatch.setattr(near, "HELD", held)
        found = {r.set_key for r in near.shared_sets(table, 5, 80).collect()}
        assert found == {near.set_key(s) for s in near.shingle_sets(near_copies, 5)}


def test_texts_left_out_are_not_shuffled(spark, docs, tmp_path, monkeypatch):
    """When the chosen rows are too many to broadcast, other texts go before the shuffle of the join."""
    docs.write.parquet(str(tmp_path / "docs"))
    plans, staged = {}, near.staged

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return staged(df, name)

    monkeypatch.setattr(near, "staged", noted)
    with common.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        near.near_duplicates(spark.read.parquet(str(tmp_path / "docs")))
    assert "might_contain" in plans["near_texts"]


def test_clusters_cut_into_blocks_by_size_lose_no_link(docs, monkeypatch):
    """Blocks of a few sets give the groups that whole clusters give."""
    groups = lambda: Counter(map(tuple, near.near_duplicates(docs, 3, 60).select("doc_id", "n_shingles", "component_id").collect()))
    whole = groups()
    monkeypatch.setattr(near, "BLOCK", 60)
    assert groups() == whole and sum(doc != group for doc, _, group in whole) > 20


def test_many_short_near_copies_are_compared_in_little_memory(spark, monkeypatch):
    notices = [f"{' '.join(VOCABULARY[:20])} {i} {i % 3}" for i in range(5000)]
    sets, every = list(near.shingle_sets(notices, 2)), np.arange(5000)
    tracemalloc.start()
    found = sum(len(i) for i, _ in near.links_between(sets, every, every, 80))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 5000 ** 2 and peak < 300 << 20
    monkeypatch.setattr(near, "BLOCK_SETS", 64)
    table = spark.createDataFrame(list(enumerate(notices[:300])), "doc_id long, text string")
    assert {r.component_id for r in near.near_duplicates(table, 2, 80).collect()} == {0}


def test_context_tree_counts_and_probabilities(spark, docs, rows, none):
    model = context_tree.ContextTreeModel(docs)
    got = {r.doc_id: r for r in model.score(docs, ["doc_id"]).collect()}
    count = Counter(w for r in rows for w in words_of(r[1]))
    total, distinct = sum(count.values()) + len(rows), len(count) + 1
    for r in rows:
        words = words_of(r[1])
        base = sum(np.log10((count[w] + 1) / (total + distinct + 1)) for w in words)
        assert got[r[0]].n_tokens == len(words) + 1 == got[r[0]].n_known
        assert got[r[0]].base_score == pytest.approx(base + np.log10((len(rows) + 1) / (total + distinct + 1)))
    counted = context_tree._count([r[1] or "" for r in rows])[0]
    levels, up = context_tree.grow(*counted)
    tree = context_tree.grow_top(*up) + levels
    context = counted[0][len(counted[0]) // 2] >> np.uint64(8) << np.uint64(8)
    chances = 10 ** context_tree.code_lengths(tree, context + np.arange(256, dtype=np.uint64))
    assert chances.sum() == pytest.approx(1)
    assert context_tree.ContextTreeModel(none).score(docs, ["doc_id"]).count() == len(rows)
    assert model.score(none, ["doc_id"]).count() == 0


@given(st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=300))
def test_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    assert (unpack_block(b"xx" + pack_block(ids), 2) == ids).all()


@settings(deadline=None, max_examples=200)
@given(st.text(alphabet=st.one_of(st.sampled_from(" .,'\n\t#aé1ßB 中"), st.characters(codec="utf-8")), max_size=60))
def test_pieces_encode_like_the_tokenizer(text):
    if not hasattr(test_pieces_encode_like_the_tokenizer, "made"):
        with open(tokens.default_tokenizer(), encoding="utf-8") as f:
            content = f.read()
        test_pieces_encode_like_the_tokenizer.made = PieceEncoder(content), Tokenizer.from_str(content)
    encoder, plain = test_pieces_encode_like_the_tokenizer.made
    for t in (text, text + "<|endoftext|>" + text):
        assert encoder.encode([t])[0].tolist() == plain.encode(t, add_special_tokens=False).ids


def test_pieces_are_found_again_by_their_keys_and_forgotten_in_time():
    """A piece is encoded once; a full memory starts anew and changes no ids. White space of any kind holds pieces together."""
    with open(tokens.default_tokenizer(), encoding="utf-8") as f:
        content = f.read()
    draw, plain = random.Random(6), Tokenizer.from_str(content)
    texts = [" ".join(draw.choice(VOCABULARY) + draw.choice(["", ".", ",x", "\u00a0 ", "\u3000  y", "é", "“"]) for _ in range(80)) for _ in range(40)]
    for limit, again in ((64 << 20, 0), (1 << 10, 1)):
        encoder, learned = PieceEncoder(content, limit), []
        learn = encoder._encode_new
        encoder._encode_new = lambda new: learned.append(len(new)) or learn(new)
        for _ in range(2):
            assert [x.tolist() for x in encoder.encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
        assert len(learned) == 1 + again and len(encoder.place) * 4 <= max(limit, 1 << 10)


def test_token_file_keeps_ids_in_order(spark, docs, rows, none, tmp_path):
    plain = Tokenizer.from_file(tokens.default_tokenizer())
    tokens.write_token_file(docs, tokens.default_tokenizer(), str(tmp_path / "a"))
    got = sorted(tokens.read_token_file(spark, str(tmp_path / "a")).collect(), key=lambda r: r.start)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    want = [plain.encode(r[1] or "", add_special_tokens=False).ids + [2] for r in ordered]
    assert [r.doc_id for r in got] == [r[0] for r in ordered]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in got] == want
    assert [r.start for r in got] == np.cumsum([0, *map(len, want[:-1])]).tolist()
    tokens.write_token_file(none, tokens.default_tokenizer(), str(tmp_path / "b"))
    assert tokens.read_token_file(spark, str(tmp_path / "b")).count() == 0


def test_shards_are_even_and_gapless(docs, rows, none):
    got = sharding.deal_shards(docs, 4).collect()
    loads = Counter()
    for r in got:
        loads[r.shard] += r["size"]
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == Counter(
        (r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows)
    longest = max(len((r[1] or "").encode()) for r in rows)
    assert max(loads.values()) - min(loads.values()) <= longest
    for s in range(4):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))
    assert sharding.deal_shards(none).count() == 0


def test_equal_texts_share_a_shard_unless_too_large_for_one(spark):
    draw = random.Random(5)
    copies = {"small group ": 30, "large group ": 300, "a group that no shard has room for ": 900}
    texts = [t * 3 for t, n in copies.items() for _ in range(n)] + [" ".join(draw.choices(VOCABULARY, k=9)) for _ in range(1000)]
    table = spark.createDataFrame([(i % 50, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(6)
    got = sharding.deal_shards(table, 4).collect()
    loads, homes = Counter(), {}
    for r in got:
        loads[r.shard] += r["size"]
        homes.setdefault(r.text_crc32, set()).add(r.shard)
    assert [r.slot for r in sorted(got, key=lambda r: (r.shard, r.slot))] == [
        i for s in range(4) for i in range(sum(r.shard == s for r in got))]
    assert max(loads.values()) - min(loads.values()) < sum(loads.values()) / 200
    split = zlib.crc32(b"a group that no shard has room for " * 3)
    assert {c for c, shards in homes.items() if len(shards) > 1} == {split}


@pytest.mark.parametrize("step,even", [(mixing.GOLDEN, True), (0.0, False)])
def test_token_file_follows_the_mix(spark, tmp_path, monkeypatch, step, even):
    """Every stretch of the file holds the sources near their target shares, thanks to the schedule's points."""
    monkeypatch.setattr(mixing, "GOLDEN", step)
    draw = random.Random(4)
    made = [(i, " ".join(draw.choices(VOCABULARY, k=draw.randint(5, 15))), "aab"[i % 3]) for i in range(1500)]
    table = spark.createDataFrame(made, "doc_id long, text string, source string").repartition(5)
    mixing.mixed_documents(table, block_words=50).write.parquet(str(tmp_path / "mix"))
    mix = spark.read.parquet(str(tmp_path / "mix"))
    tokens.write_token_file(mix, tokens.default_tokenizer(), str(tmp_path / "ids"), order=tokens.stored_order(mix))
    found = sorted(tokens.read_token_file(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    sources = np.array([made[r.doc_id][2] == "b" for r in found])
    windows = np.convolve(sources, np.ones(200) / 200, "valid")
    assert len(found) == mix.count() > 2000
    assert (abs(windows - sources.mean()).max() < 0.08) == even


def test_row_ids_are_unique_for_stored_and_derived_tables(spark, docs, rows, tmp_path):
    docs.write.parquet(str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))
    twice = stored.withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2))))
    for table, n in ((stored, len(rows)), (twice, 2 * len(rows)), (docs, len(rows))):
        assert mixing._with_row_ids(table).select("_row").distinct().count() == n
    assert mixing._with_row_ids(stored).schema["_row"].dataType.typeName() == "struct"


def test_mix_meets_its_targets(docs, rows, none):
    got = mixing.taken_words(docs, block_words=64).collect()
    assert len(got) == len(rows) and all(r.taken <= 2 * r["size"] for r in got)
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len(words_of(r[1]))
    targets = mixing.fill_targets(sizes, mixing.cycle_weights(sizes), 1.5 * sum(sizes.values()), 2)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert abs(sum(r.taken for r in got) - sum(targets.values())) <= len(targets)
    _, plan = mixing.mix_sources(docs, block_words=64)
    slots = [r.slot for r in plan.select("slot").distinct().collect()]
    assert len(slots) == plan.groupBy("slot").agg({"words": "sum"}).filter("`sum(words)` <= 64").count()
    assert mixing.taken_words(none).count() == 0


def test_top_k_equals_a_full_sort(spark):
    draw = np.random.default_rng(3)
    x = draw.integers(-3, 4, (300, 6))
    vectors = spark.createDataFrame([(i, [float(a) for a in v]) for i, v in enumerate(x)] + [(None, [1.0]), (900, None)],
                                    "vec_id long, q array<double>")
    got = topk.exact_top_k(vectors, vectors.filter("vec_id % 20 = 0"), k=7, tile_rows=16, fan_in=3).collect()
    for q in range(0, 300, 20):
        score = x @ x[q]
        order = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:7]
        assert [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] == [
            (i, score[i]) for i in order]
    odd = spark.createDataFrame([(1, [1.0, None]), (2, [float("nan")]), (3, [0.99, -0.01]), (4, None)],
                                "vec_id long, embedding array<float>")
    assert [tuple(r) for r in topk.quantised(odd).collect()] == [(3, [63.0, -1.0])]


def test_languages_and_toxic_words_are_learned(spark, none):
    draw = random.Random(1)
    stems = {"en": "the thing with where shall", "de": "der schicht keit nicht zwei", "fr": "eau leur quoi été où",
             "es": "ñandú ción llama pero muy"}
    made, toxic = [], []
    for i in range(600):
        lang = draw.choice(list(stems))
        words = [draw.choice(stems[lang].split()) + draw.choice(VOCABULARY) for _ in range(30)]
        toxic.append(int(i % 4 == 0))
        if toxic[-1]:
            words[7] = "blockhead"
        made.append((i, " ".join(words), lang, toxic[-1]))
    table = spark.createDataFrame(made, "doc_id long, text string, lang string, toxic int")
    found = language.identify_languages(table.filter("doc_id >= 300"), language.train_language_model(table.filter("doc_id < 300")))
    assert found.filter("lang = lang_pred").count() >= 297
    empty = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    assert {r.lang_pred for r in language.identify_languages(empty, language.train_language_model(table)).collect()} == {"und"}
    assert language.train_language_model(none) is None and toxicity.train_toxicity_model(table.filter("toxic = 0")) is None
    model = toxicity.train_toxicity_model(table.filter("doc_id < 300").select("text", "toxic"))
    scored = toxicity.score_toxicity(table.filter("doc_id >= 300"), model, ["toxic"]).toPandas()
    assert ((scored.score >= 0.3) == (scored.toxic == 1)).mean() > 0.98
    plain, gapped, clean = model.word_scores(["blockhead", "blocxkhead", "thingbana"])
    assert gapped > clean and plain > 0.5


def test_texts_in_unlearned_languages_go(spark):
    draw = random.Random(2)
    stems = {"en": "the thing with where shall", "de": "der schicht keit nicht zwei", "fr": "eau leur quoi été où",
             "es": "ñandú ción llama pero muy"}
    text = lambda lang: " ".join(draw.choice(stems[lang].split()) + draw.choice(VOCABULARY) for _ in range(30))
    made = [(i, text(lang), lang) for i, lang in enumerate([*stems] * 60)]
    other = ["Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
             "Все люди рождаются свободными и равными в своем достоинстве и правах.",
             "xq zvkj wpfq jjhg kzxv qqpw vbnm zxcv qwrt plkj hgfd xcvb nmqw zzkq vvxj pqwz kjhx"]
    table = spark.createDataFrame([*made, *((1000 + i, t, None) for i, t in enumerate(other)), (2000, f"{text('en')} 12 %%% 4711", None)],
                                  "doc_id long, text string, lang string")
    assert {r.doc_id for r in language.in_known_language(table).collect()} == {*range(len(made)), 2000}


def test_leaks_survive_new_numbers_and_names(spark, none):
    item = "A farmer named John has 12 apples and gives 3 kg of apples to his sister Mary every single day."
    benchmark = spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")
    texts = [f"Before. {item} After.", item.replace("John", "Peter").replace("12", "37").replace("Mary", "Anna"), item.lower(),
             "A farmer named Peter has 37 pears and eats them.", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.renamed for r in leaks.find_leaks(table, benchmark).collect()} == {0: 0, 1: 3, 2: 0}
    assert {r.doc_id for r in leaks.without_leaks(table, benchmark).collect()} == {3, 4, 5}
    assert leaks.find_leaks(none, benchmark).count() == 0


def test_one_changed_number_does_not_hide_a_leak(spark):
    item = ("The baker puts 12 loaves on the long shelf before the shop opens and sells most of them to people who "
            "walk past on their way to the old station, then he bakes another 12 loaves for the late evening.")
    texts = [item.replace("another 12", "another 15"), item.replace("12", "15"), item]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.matched, r.renamed) for r in leaks.find_leaks(table, benchmark).collect()}
    assert set(found) == {0, 1, 2} and found[1] == (found[2][0], 1) and found[2][1] == 0 and 6 <= found[0][0] < found[2][0]


def test_short_and_numeric_items_are_found_as_they_stand(spark):
    items = ["What is 7 plus 5?", "12 + 30 + 41 + 55 + 67 + 78 + 80 + 93 equals what", "?!"]
    texts = [f"Before. {items[0]} After. {items[0]}", "what is 7 plus 6?", f"So {items[1]}", items[1].replace("93", "94"),
             "What is 7", "plus 5", items[0]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = sorted((r.doc_id, r.item_id, r.first_word) for r in leaks.find_leaks(table, benchmark).collect())
    assert found == [(0, 0, 1), (2, 1, 1), (6, 0, 0)]


def test_pipeline_stages_keep_the_columns(spark, docs, none):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).columns == docs.columns
        assert stage(spark, none, root).count() == 0
    assert corpus_pipeline.run(spark, root).filter("n_tokens > 0").count() > 100
    left = [os.path.join(shared_dir(spark), PACKAGE_DIR, name.replace(" ", "_")) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert [os.listdir(path) for path in left] == [[]] * 4  # each stage's table goes once the next has been written
