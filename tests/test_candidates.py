"""Candidate merging, folding, coverage by existing indexes, screening and DDL."""

from tuneloop.operators import candidates as cand

CAND = ("database_id long, table_name string, index_name string, "
        "key_cols array<struct<name:string,descending:boolean>>, includes array<string>, origins array<string>")
CATALOG = ("index_id long, database_id long, table_name string, index_name string, "
           "key_cols array<struct<name:string,descending:boolean>>, includes array<string>, is_primary boolean, "
           "is_unique boolean, created_at timestamp_ntz")


def keys(*names, desc=()):
    return [(n, n in desc) for n in names]


def catalog(spark, rows=()):
    import datetime as dt
    base = [(1, 1, "T", "PK_T", keys("Id"), [], True, True, dt.datetime(2023, 12, 1))]
    return spark.createDataFrame(base + list(rows), CATALOG)


def test_chain_of_prefixes_folds_into_shortest_extension(spark):
    c = spark.createDataFrame([
        (1, "T", "x", keys("A"), ["P"], ["hint:1"]),
        (1, "T", "x", keys("A", "B"), ["Q"], ["hint:2"]),
        (1, "T", "x", keys("A", "B", "C"), [], ["hint:3"]),
        (1, "T", "x", keys("A", "D"), [], ["hint:4"]),
        (1, "T", "x", keys("A", "B", desc=("B",)), ["R"], ["hint:5"]),
    ], CAND)
    out = {tuple(k.name for k in r.key_cols): r for r in cand.dedupe_candidates(c, catalog(spark)).collect()}
    assert set(out) == {("A", "B", "C"), ("A", "D")}
    abc = out[("A", "B", "C")]
    assert [k.descending for k in abc.key_cols] == [False, False, False]
    assert abc.includes == ["Q", "R"] and abc.origins == ["hint:2", "hint:3", "hint:5"]
    ad = out[("A", "D")]
    assert ad.includes == ["P"] and ad.origins == ["hint:1", "hint:4"]
    assert ad.index_name == "IX_T_A_D"


def test_merge_takes_descending_and_is_idempotent(spark):
    c = spark.createDataFrame([
        (1, "T", "x", keys("A", "B"), ["C"], ["hint:1"]),
        (1, "T", "x", keys("A", "B", desc=("B",)), ["D", "A"], ["hint:2"]),
    ], CAND)
    once = cand.dedupe_candidates(c, catalog(spark))
    twice = cand.dedupe_candidates(once, catalog(spark))
    r = once.collect()
    assert len(r) == 1 and [k.descending for k in r[0].key_cols] == [False, True]
    assert r[0].includes == ["C", "D"]
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_candidate_covered_by_existing_index_is_dropped(spark):
    import datetime as dt
    cat = catalog(spark, [(2, 1, "T", "IX_T_A_B", keys("A", "B"), ["C"], False, False, dt.datetime(2023, 12, 1))])
    c = spark.createDataFrame([
        (1, "T", "x", keys("A"), ["Id", "C"], ["hint:1"]),
        (1, "T", "x", keys("B"), [], ["hint:2"]),
        (1, "T", "x", keys("A", "E"), ["Z"], ["hint:3"]),
    ], CAND)
    out = {tuple(k.name for k in r.key_cols) for r in cand.dedupe_candidates(c, cat).collect()}
    assert out == {("B",), ("A", "E")}


def test_same_keys_in_another_order_are_different(spark):
    c = spark.createDataFrame([(1, "T", "x", keys("A", "B"), [], ["hint:1"]),
                               (1, "T", "x", keys("B", "A"), [], ["hint:2"])], CAND)
    assert cand.dedupe_candidates(c, catalog(spark)).count() == 2


def test_ddl_quotes_odd_names_and_omits_empty_includes(spark):
    c = spark.createDataFrame([(1, "My Table", "IX odd]name", keys("Ticket Notes", "B", desc=("B",)), [], [])], CAND)
    assert cand.render_index_ddl(c).first().ddl == (
        "CREATE NONCLUSTERED INDEX [IX odd]]name] ON dbo.[My Table]([Ticket Notes], B DESC);")


def test_redundant_indexes_prefers_fewest_keys(spark):
    import datetime as dt
    t = dt.datetime(2023, 12, 1)
    cat = catalog(spark, [
        (2, 1, "T", "IX_a", keys("A"), [], False, False, t),
        (3, 1, "T", "IX_ab", keys("A", "B"), [], False, False, t),
        (4, 1, "T", "IX_abc", keys("A", "B", "C"), [], False, False, t),
        (5, 1, "T", "IX_ab2", keys("A", "B"), ["X"], False, False, t),
        (6, 1, "T", "UQ_a", keys("A"), [], False, True, t),
    ])
    out = {r.index_name: r.covered_by for r in cand.redundant_indexes(cat).collect()}
    assert out == {"IX_a": "IX_ab", "IX_ab2": "IX_ab", "IX_ab": "IX_abc"}
