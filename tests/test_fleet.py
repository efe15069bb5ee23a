"""Comparisons across a fleet and the order of a rollout, on made-up databases."""

import random
from statistics import median

from pyspark.sql import functions as F

from tuneloop.operators import fleet
from tuneloop.plans import advice


def test_medians_equal_a_full_sort(spark):
    """One group holds most rows and many equal values; it is spread over several partitions."""
    draw = random.Random(4)
    rows = [(draw.choice("aaaaaaab"), draw.choice([draw.random(), float(draw.randint(0, 5))])) for _ in range(5001)]
    rows += [("c", 1.0), ("c", 4.0), ("d", None), (None, 7.0), ("a", None)]
    table = spark.createDataFrame(rows, "name string, value double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.name: r.median for r in fleet.exact_medians(table, ["name"], "value").filter("name is not null").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {n: median(v for m, v in rows if m == n and v is not None) for n in "abc"}


def _fleet(spark, databases=40, shapes=15, seed=9):
    draw = random.Random(seed)
    made = []
    for db in range(databases):
        for shape in draw.sample(range(shapes), draw.randint(1, 3)):
            keys = [{"name": f"C{shape}", "descending": False}]
            made.append((db, "Tickets", f"IX_{db}_{shape}", keys, ["X"], 100.0 * (1 + shape % 4)))
    schema = ("database_id long, table_name string, index_name string, key_cols array<struct<name:string,descending:boolean>>, "
              "includes array<string>, score double")
    return spark.createDataFrame(made, schema), made


def test_each_wave_covers_the_open_advice_better_than_chance(spark):
    table, made = _fleet(spark)
    got = fleet.rollout_waves(table, sizes=(3, 5)).collect()
    assert len(got) == len(made)
    waves = {w: {r.database_id for r in got if r.wave == w} for w in (1, 2, 3)}
    assert [len(waves[w]) for w in (1, 2, 3)] == [3, 5, 32]
    worth, offers = {}, {}
    for db, _, _, keys, _, score in made:
        worth[keys[0]["name"]] = worth.get(keys[0]["name"], 0) + score
        offers.setdefault(db, set()).add(keys[0]["name"])
    draw, tried = random.Random(1), set()
    for wave in (1, 2):
        gain = lambda dbs: sum(worth[s] for s in set().union(*(offers[d] for d in dbs)) - tried)
        rest = sorted(set(offers) - set().union(*(waves[w] for w in range(1, wave))))
        chance = [gain(draw.sample(rest, len(waves[wave]))) for _ in range(300)]
        assert gain(waves[wave]) >= sorted(chance)[-6]
        tried |= set().union(*(offers[d] for d in waves[wave]))
        covered = {r.covered_pct for r in got if r.wave == wave}
        assert len(covered) == 1 and abs(covered.pop() - 100 * sum(worth[s] for s in tried) / sum(worth.values())) < 1e-9
    assert all(r.first_trial == (r.wave == min(q.wave for q in got if q.key_cols == r.key_cols)) for r in got)


def test_small_fleets_fill_the_first_waves(spark):
    table, made = _fleet(spark, databases=2)
    assert {(r.database_id, r.wave) for r in fleet.rollout_waves(table, sizes=(1, 4)).collect()} <= {(0, 1), (1, 1), (0, 2), (1, 2)}
    assert fleet.rollout_waves(table.limit(0)).count() == 0


def test_rollout_holds_every_recommended_creation(spark, sf001):
    waves = advice.rollout_waves(spark, sf001)
    assert waves.count() > 0 and waves.filter(F.col("ddl").isNull() | (F.col("wave") < 1)).count() == 0
